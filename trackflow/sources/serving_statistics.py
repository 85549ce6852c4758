"""The serving statistics table: an append-only history of timestamped JSON statistics and anomalies per model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct

from trackflow.sources.keyed_table import KeyedTable

_SCHEMA = "model_name string, timestamp timestamp, statistics string, anomalies string"


def _get_statistics_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/serving_statistics", _SCHEMA, keys=[])


def append_statistics(df: DataFrame, folder: str, batch_id: int | None = None) -> None:
    """Append (model_name, statistics, anomalies) rows with the current timestamp. Idempotent per ``batch_id``."""
    _get_statistics_table(df.sparkSession, folder).upsert(
        df.withColumn("timestamp", current_timestamp()), batch_id
    )


def read_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the statistics from all runs. The result is empty before the first run."""
    return _get_statistics_table(spark, folder).read()


def read_latest_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest record for each model. The result is empty before the first run."""
    latest_record = F.max(struct("timestamp", "statistics", "anomalies")).alias(
        "newest"
    )
    return (
        read_statistics(spark, folder)
        .groupBy("model_name")
        .agg(latest_record)
        .select("model_name", "newest.*")
    )

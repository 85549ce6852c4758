"""Request log stored as one JSON line per served request, partitioned by model and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, url_encode

from trackflow.functions.time import utc_day
from trackflow.sources.datasets import infer_format, read_dataset, write_dataset
from trackflow.sources.filesystem import glob_paths
from trackflow.sources.schemas import RESPONSE_SCHEMA
from trackflow.sources.workspace import materialize_with_aggregates

_PARTITION_COLUMNS = ["model", "day"]

_LOG_SCHEMA = (
    f"request_id bigint, model_name string, model_version string, request string, response {RESPONSE_SCHEMA},"
    " latency_ms double"
)


def append_to_log(requests: DataFrame, path: str) -> None:
    """Append requests to the log at a ``.json`` path, deduplicating by ID against only the affected day partitions."""
    entries = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        "model_name",
        "model_version",
        "request",
        "response",
        "latency_ms",
        col("ts").alias("timestamp"),
        url_encode("model_name").alias("model"),
        utc_day("ts").cast("string").alias("day"),
    )
    entries, aggregates = materialize_with_aggregates(entries, days=collect_set("day"))
    spark = requests.sparkSession
    if partition_paths := [
        folder
        for day in aggregates["days"]
        for folder in glob_paths(spark, f"{path}/model=*/day={day}")
    ]:
        entries = entries.join(
            spark.read.schema("request_id bigint").json(partition_paths),
            "request_id",
            "left_anti",
        )
    write_dataset(
        entries.hint("rebalance", *_PARTITION_COLUMNS),
        path,
        mode="append",
        partition_by=_PARTITION_COLUMNS,
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read all requests from a partitioned JSON log or a Parquet table."""
    if infer_format(path) == "json":
        entries = read_dataset(spark, path, f"{_LOG_SCHEMA}, timestamp timestamp")
        return entries.drop(*_PARTITION_COLUMNS).withColumnRenamed("timestamp", "ts")
    return read_dataset(spark, path, f"{_LOG_SCHEMA}, ts timestamp")

"""Append-only table of metric points, written by jobs and read by the alerting jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)

from trackflow.sources.datasets import open_dataset, write_dataset
from trackflow.sources.filesystem import exists


def append_points(points: DataFrame, path: str, labels: Sequence[str] = ()) -> None:
    """Append (model_name, metric, value) rows as model-level metric points; ``ts`` defaults to the current time.

    ``labels`` lists dimension columns, such as a feature or step, which are serialized as JSON. Points with an
    explicit ``ts`` are deduplicated against the existing table, so reruns are idempotent.
    """
    now = current_timestamp()
    output_df = points.select(
        "model_name",
        "metric",
        lit(None).cast("string").alias("replica_name"),
        "ts" if "ts" in points.columns else now.alias("ts"),
        col("value").cast("double"),
        now.alias("received_at"),
        (to_json(struct(*labels)) if labels else lit("{}")).alias("labels"),
    )
    spark = points.sparkSession
    if "ts" in points.columns and exists(spark, path):
        min_ts_micros = points.agg(F.min(unix_micros("ts"))).first()[0]
        min_ts = timestamp_micros(lit(min_ts_micros or 0))
        existing_df = open_dataset(spark, path, output_df.schema).filter(
            col("ts") >= min_ts
        )
        new_df = output_df.drop("received_at").exceptAll(
            existing_df.drop("received_at")
        )
        output_df = new_df.withColumn("received_at", now).select(*output_df.columns)
    write_dataset(output_df, path, mode="append")

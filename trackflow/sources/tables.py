"""Batch and streaming readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackflow.sources.datasets import (
    READ_OPTIONS,
    infer_format,
    open_dataset,
    repartition_scan,
)
from trackflow.sources.filesystem import exists
from trackflow.sources.schemas import TABLE_SCHEMAS


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table with its declared schema."""
    return open_dataset(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def load_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table for text parsing, repartitioning it across all cores if it is small."""
    return repartition_scan(load_table(spark, data_dir, table_name))


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read files arriving at ``path`` as a stream, using the declared schema of ``table_name``."""
    file_format = infer_format(path)
    if not exists(spark, path):
        raise FileNotFoundError(f"No such data set: {path}")
    reader = (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .format(file_format)
        .options(**READ_OPTIONS[file_format])
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark's file source requires a directory or a glob. Converting the path to a glob also supports single files.
    path = path.rstrip("/")
    return reader.load(f"{path[:-1]}[{path[-1]}]")

"""Read and write CSV, JSON Lines and Parquet datasets. The format is inferred from the path's extension."""

from collections.abc import Mapping, Sequence
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from trackflow.functions import quoted
from trackflow.functions.text import list_as_text
from trackflow.session import get_parallelism
from trackflow.sources.filesystem import exists, glob_paths, stored_bytes
from trackflow.sources.workspace import materialize

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# RFC 4180 without whitespace trimming. Nulls are written as unquoted empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
    "parquet": {},
}
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}
READ_OPTIONS = {
    # Without a custom nullValue, Spark also reads quoted empty fields as null.
    "csv": {
        **_CSV_OPTIONS,
        **_STRICT_READ_OPTIONS,
        "multiLine": "true",
        "nullValue": "\0null\0",
        "enforceSchema": "false",
    },
    "json": _STRICT_READ_OPTIONS,
    "parquet": {},
}

WriteMode = Literal["create", "replace", "append"]
_SAVE_MODES = {"create": "errorifexists", "replace": "overwrite", "append": "append"}

_MIN_SPEEDUP = 4
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_BYTES_PER_TASK = 128 << 20


def infer_format(path: str) -> str:
    """Infer the file format from the path's extension; raise ValueError if it is unsupported."""
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix not in READ_OPTIONS:
        raise ValueError(
            f"Unsupported data format: {path} must end in .csv, .json or .parquet"
        )
    return suffix


def open_dataset(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Load a dataset known to match ``schema``; without a schema, all CSV columns are read as strings."""
    file_format = infer_format(path)
    if not exists(spark, path):
        raise FileNotFoundError(f"No such data set: {path}")
    return spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])


def read_dataset(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` by name, ignoring any others; fail if a CSV or Parquet column is missing.

    Array columns declared as strings are converted to comma-separated strings.
    """
    expected_schema = StructType.fromDDL(schema)
    if infer_format(path) == "json":
        return open_dataset(spark, path, expected_schema)
    df = open_dataset(spark, path)
    missing_columns = [name for name in expected_schema.names if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
    if infer_format(path) == "csv":
        csv_fields = [
            (
                expected_schema[n]
                if n in expected_schema.names
                else StructField(n, StringType())
            )
            for n in df.columns
        ]
        df = open_dataset(spark, path, StructType(csv_fields))
    string_columns = {
        field.name
        for field in expected_schema
        if isinstance(field.dataType, StringType)
    }
    array_columns = [
        field.name
        for field in df.schema
        if field.name in string_columns and isinstance(field.dataType, ArrayType)
    ]
    return conform_to_schema(
        df.withColumns({name: list_as_text(name) for name in array_columns}), schema
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema``, in order, and cast them to the declared types."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *(
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"cast(null AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in StructType.fromDDL(schema)
    )
    return spark.range(1).limit(0).selectExpr(*null_exprs)


def create_summary_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of summary statistics; columns missing from a row are null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def repartition_scan(df: DataFrame, files: Sequence[str] | None = None) -> DataFrame:
    """Repartition a scan with low parallelism ahead of expensive per-row work.

    CSV files may contain quoted newlines, so they are not splittable and each is read by a single task. Batch CSV input
    is therefore always repartitioned and materialized, so it is read only once. Other formats are splittable and are
    repartitioned only when the input is a few modest-sized files, by hashing the first column, which should be an ID.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles() if files is None else files
    if not df.isStreaming and any(file.lower().endswith(".csv") for file in files):
        total_bytes = sum(stored_bytes(spark, file) for file in files)
        return materialize(
            df.repartition(
                max(get_parallelism(spark), total_bytes // _MAX_BYTES_PER_TASK)
            )
        )
    if len(files) * _MIN_SPEEDUP > num_cores:
        return df
    total_bytes = sum(stored_bytes(spark, file) for file in files)
    num_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < _MIN_SPEEDUP or total_bytes >= num_cores * _MAX_BYTES_PER_TASK:
        return df
    return df.repartition(num_partitions, quoted(df.columns[0]))


def write_dataset(
    df: DataFrame,
    path: str,
    mode: WriteMode = "create",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write a DataFrame as a folder of part files.

    By default the path must not exist. 'replace' refuses to overwrite any data other than a previous run's output.
    """
    spark = df.sparkSession
    file_format = infer_format(path)
    if mode != "append" and exists(spark, path):
        if mode == "create":
            raise FileExistsError(f"{path} already exists")
        if stored_bytes(spark, path) and not _is_previous_output(df, path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run"
            )
    options = WRITE_OPTIONS[file_format] | options
    df.write.save(
        path, file_format, _SAVE_MODES[mode], list(partition_by) or None, **options
    )


def _is_previous_output(df: DataFrame, path: str) -> bool:
    """Return whether ``path`` holds an uncommitted Spark write, or a committed one with the same columns as ``df``."""
    spark = df.sparkSession
    if exists(spark, f"{path}/_SUCCESS"):
        return set(open_dataset(spark, path).columns) == set(df.columns)
    return exists(spark, f"{path}/_temporary")


def validate_output_path(
    spark: SparkSession, output_path: str, input_path: str
) -> None:
    """Fail fast if the output format is unsupported or writing the output would overwrite the input."""
    infer_format(output_path)
    for output_match in glob_paths(spark, output_path):
        if any(
            f"{input_match}/".startswith(f"{output_match}/")
            for input_match in glob_paths(spark, input_path)
        ):
            raise ValueError(
                f"The output {output_path} would replace the input {input_path}"
            )


def write_and_reload(df: DataFrame, path: str, mode: WriteMode = "create") -> DataFrame:
    """Write a DataFrame and read it back so downstream steps do not recompute it."""
    write_dataset(df, path, mode)
    return open_dataset(df.sparkSession, path, df.schema)


def write_and_reload_with_count(
    df: DataFrame, path: str, mode: WriteMode = "create"
) -> tuple[DataFrame, int]:
    """Like :func:`write_and_reload`, but also return the row count observed during the write."""
    observation = Observation()
    reloaded_df = write_and_reload(
        df.observe(observation, count("*").alias("rows")), path, mode
    )
    return reloaded_df, observation.get["rows"]

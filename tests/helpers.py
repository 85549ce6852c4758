"""Helpers for building test inputs and comparing results."""

import importlib
import importlib.util
import math
import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackflow.cli import get_commands, is_query
from trackflow.session import BROADCAST_BYTES, GROUP_ROWS, TILE_ROWS
from trackflow.sources.schemas import TABLE_SCHEMAS
from trackflow.sources.workspace import get_shared_dir

Rows = list[dict[str, Any]]

# Low thresholds make small inputs exercise the code paths for large tables and skewed groups.
TINY_LIMITS = {
    BROADCAST_BYTES: "300",
    GROUP_ROWS: "3",
    TILE_ROWS: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

QUERIES = {
    function.__name__: function
    for function in get_commands().values()
    if is_query(function)
}


def get_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    module = f"{query.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query.__name__.upper(), None
    )


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(day: int, seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on the given day of March 2025."""
    return datetime(2025, 3, day, tzinfo=UTC) + timedelta(seconds=seconds)


def create_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from tuples or mappings. Mappings may omit columns."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def append_rows(data_dir: Path, table: str, rows: Iterable[Mapping | Sequence]) -> str:
    """Append rows to an input table as a new Parquet file and return the table's path."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, TABLE_SCHEMAS[table]),
        path / f"part-{len(list(path.iterdir())):04d}.parquet",
    )
    return str(path)


def read_table_rows(data_dir: str | Path, table: str) -> Rows:
    """Read all rows of an input table as dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (tuple(row.values()) for row in collect_rows(df.select(*columns or "*")))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(data_dir: str | Path, sql: str) -> Rows:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        result = connection.execute(sql)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return float(value) if isinstance(value, Decimal) else value


def _without_floats(value: Any) -> str:
    if isinstance(value, list):
        return str([_without_floats(item) for item in value])
    return "" if isinstance(value, float) else repr(value)


def _same(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(expected[0])
    sorted_results = (
        sorted(
            (_normalize_value(list(row.values())) for row in rows), key=_without_floats
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(*sorted_results) if not _same(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0][0]} instead of {mismatches[0][1]}"


def parse_entries(text: str | None) -> set[str]:
    """Parse a comma-separated list into a set of trimmed, non-empty entries."""
    return {entry.strip() for entry in (text or "").split(",")} - {""}


def tokenize(text: str | None) -> list[str]:
    """Split text into lowercase tokens of at least two word characters."""
    return re.findall(r"\w\w+", (text or "").lower())


def list_scratch_files(spark: SparkSession) -> set[str]:
    """Return the names of the session's checkpoint directories and shuffle files."""
    checkpoints = Path(urlsplit(get_shared_dir(spark)).path).glob("rdd-*")
    shuffle_files = Path(spark.conf.get("spark.local.dir")).glob(
        "blockmgr-*/*/shuffle_*.data"
    )
    return {path.name for path in (*checkpoints, *shuffle_files)}

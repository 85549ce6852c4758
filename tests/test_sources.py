"""Tests for file I/O, stored tables and the shared working directory."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    collect_sorted_tuples,
)
from trackflow.sources.datasets import validate_output_path, read_dataset, write_dataset
from trackflow.sources.filesystem import read_json, write_json
from trackflow.sources.keyed_table import KeyedTable
from trackflow.sources.request_log import append_to_log, read_requests
from trackflow.sources.workspace import materialize, get_unique_run_dir, get_shared_dir

TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    'q"x',
    '""',
    "back\\",
    'b\\"s',
    "l\nb",
    "c\r\nd",
    "e\rf",
]
TEXTS += ["NA", "null", "\\N", "#x", "é🎵"]


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet"])
def test_round_trip_preserves_strings_and_nulls(spark, tmp_path, suffix):
    schema = "first string, id bigint, number double, last string"
    df = create_df(
        spark,
        [(text, n, n / 3 if n else None, text) for n, text in enumerate(TEXTS)],
        schema,
    )
    write_dataset(df, f"{tmp_path}/new/folder/rows.{suffix}")
    assert collect_sorted_tuples(
        read_dataset(spark, f"{tmp_path}/new/folder/rows.{suffix}", schema)
    ) == collect_sorted_tuples(df)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b"extra,name,id\r\nx,Alba,7\r\n")
    assert collect_sorted_tuples(
        read_dataset(spark, f"{tmp_path}/rows.csv", "id bigint, name string")
    ) == [(7, "Alba")]


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("name\nAlba\n")
    with pytest.raises(ValueError, match="lacks the column.*id, artist"):
        read_dataset(
            spark, f"{tmp_path}/rows.csv", "id bigint, name string, artist string"
        )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_dataset(spark, f"{tmp_path}/absent.csv", "id bigint")
    with pytest.raises(ValueError, match="Unsupported data format"):
        read_dataset(spark, f"{tmp_path}/rows.npz", "id bigint")


def test_overwrites_only_previous_output_in_replace_mode(spark, tmp_path):
    (tmp_path / "precious.csv").write_text("id\n1\n")
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        write_dataset(spark.range(2), f"{tmp_path}/precious.csv", "replace")
    write_dataset(spark.range(2), f"{tmp_path}/out.csv")
    with pytest.raises(FileExistsError, match="already exists"):
        write_dataset(spark.range(3), f"{tmp_path}/out.csv")
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        write_dataset(spark.range(3).toDF("other"), f"{tmp_path}/out.csv", "replace")
    with pytest.raises(ValueError, match="would replace the input"):
        validate_output_path(
            spark, f"{tmp_path}/out.csv", f"file:{tmp_path}/out.csv/part-*.csv"
        )
    write_dataset(spark.range(1), f"{tmp_path}/out.csv", "replace")
    assert collect_sorted_tuples(
        read_dataset(spark, f"{tmp_path}/out.csv", "id bigint")
    ) == [(0,)]


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/table", "key string, value int", ["key"])


def test_upsert_inserts_updates_and_deletes_rows(spark, table):
    assert table.is_new() and collect_sorted_tuples(table.read()) == []
    table.upsert(
        create_df(spark, [("a", 1), ("b", 1), ("c", 1), (None, 1)], table.schema)
    )
    table.upsert(
        create_df(spark, [("a", 2), (None, None)], table.schema),
        replacing=table.read().filter("key < 'c'"),
    )
    table.insert_new(create_df(spark, [("a", 3), ("d", 3)], table.schema))
    assert collect_sorted_tuples(table.read()) == [
        (None, None),
        ("a", 2),
        ("c", 1),
        ("d", 3),
    ]
    assert collect_sorted_tuples(table.read(before=1)) == [
        (None, 1),
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(create_df(spark, [("a", 1)], table.schema))
    failing_df = spark.range(9).select(
        lit("a").alias("key"), raise_error(lit("stopped")).cast("int").alias("value")
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(create_df(spark, [("a", 2)], table.schema))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_upsert_is_idempotent_per_version(spark, table):
    for value in (1, 2):
        table.upsert(create_df(spark, [("a", value)], table.schema), version=0)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_changes_are_compacted_into_new_snapshot(spark, table):
    for value in range(10):
        table.upsert(
            create_df(
                spark, [("same", value), (f"k{value}", value)], table.schema
            ).coalesce(1)
        )
    assert len(table.read().inputFiles()) == 2
    assert collect_sorted_tuples(table.read()) == [
        *((f"k{value}", value) for value in range(10)),
        ("same", 9),
    ]


def test_json_file_is_readable_after_manual_edit(spark, tmp_path):
    write_json(spark, f"{tmp_path}/settings.json", {"neurons": 64})
    (tmp_path / "settings.json").write_text('{"neurons": 16}')
    assert read_json(spark, f"{tmp_path}/settings.json") == {"neurons": 16}


def test_request_log_preserves_all_fields(spark, tmp_path):
    response = {"similar_tracks": [{"name": None, "score": math.inf}], "error": None}
    log_rows = [
        (1, "007", "9", '{"a":', response, math.nan, at(1, 0.000001)),
        (2, "", None, None, None, None, at(2)),
    ]
    requests_df = create_df(spark, log_rows, "request_logs").drop("received_at")
    append_to_log(requests_df, f"{tmp_path}/log.json")
    assert (tmp_path / "log.json" / "model=007").is_dir()
    assert_same_rows(
        collect_rows(read_requests(spark, f"{tmp_path}/log.json")),
        collect_rows(requests_df),
    )


def test_intermediate_results_use_shared_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_unique_run_dir(spark, "job")
    assert get_unique_run_dir(spark, "job") != get_unique_run_dir(spark, "job")
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))

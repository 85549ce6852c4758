"""Check that randomized and approximate queries match brute-force results within their stated tolerance."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import (
    collect_rows,
    sample_dir,
    read_table_rows,
    collect_sorted_tuples,
)
from trackflow.operators.splitting import assign_exact_splits
from trackflow.plans import releases, training_data
from trackflow.streaming.requests import stream_sampled_request_log

NUMERIC_TRACKS_SCHEMA = (
    "track_id bigint, playcount double, tags string, similar_tracks string"
)


@pytest.fixture
def data_dir():
    return sample_dir("sf0.01")


def distinct_requests(data_dir):
    return {row["request_id"]: row for row in read_table_rows(data_dir, "request_logs")}


def assert_ten_percent_sample(requests, sampled_ids):
    """Assert that about 10% of requests were sampled overall, per model and per day."""
    flags_by_group = defaultdict(list)
    for row in requests:
        for group in (None, row["model_name"], row["ts"].date()):
            flags_by_group[group].append(row["request_id"] in sampled_ids)
    for sampled_flags in flags_by_group.values():
        assert (
            abs(sum(sampled_flags) - len(sampled_flags) / 10)
            <= 1.5 * math.sqrt(len(sampled_flags)) + 2
        )


def test_splits_have_exact_sizes_and_are_evenly_distributed(spark, data_dir):
    splits = [
        split
        for _, split in collect_sorted_tuples(
            training_data.split_tracks(spark, data_dir)
        )
    ]
    holdout_size = math.ceil(len(splits) / 5)
    assert Counter(splits) == {
        "test": holdout_size,
        "validation": holdout_size,
        "train": len(splits) - 2 * holdout_size,
    }
    for decile in np.array_split(splits, 10):
        for split in ("test", "validation"):
            assert (
                abs((decile == split).sum() - len(decile) / 5)
                <= 2.5 * math.sqrt(len(decile)) + 3
            )


def test_split_ignores_row_order_and_handles_single_row(spark):
    reordered_df = spark.range(14, -1, -1).repartition(3)
    assert collect_sorted_tuples(
        assign_exact_splits(spark.range(15), "id")
    ) == collect_sorted_tuples(assign_exact_splits(reordered_df, "id"))
    assert collect_sorted_tuples(assign_exact_splits(spark.range(1), "id")) == [
        (0, "test")
    ]


def test_routes_ten_percent_of_requests_to_canary(spark, data_dir):
    requests = distinct_requests(data_dir)
    routes = collect_rows(releases.roll_out_canary(spark, data_dir))
    assert sorted(row["request_id"] for row in routes) == sorted(requests)
    assert all(
        row["routed_version"] in (row["current_version"], row["new_version"])
        for row in routes
    )
    eligible_routes = [
        row
        for row in routes
        if len({row["current_version"], row["new_version"]} - {None}) == 2
    ]
    canary_ids = {
        row["request_id"]
        for row in eligible_routes
        if row["routed_version"] == row["new_version"]
    }
    assert_ten_percent_sample(
        [requests[row["request_id"]] for row in eligible_routes], canary_ids
    )


def test_logs_ten_percent_of_requests_unchanged_without_duplicates(spark, data_dir):
    requests = distinct_requests(data_dir)
    logged_rows = collect_rows(stream_sampled_request_log(spark, data_dir))
    logged_ids = {row["request_id"] for row in logged_rows}
    assert len(logged_ids) == len(logged_rows)
    assert all(
        str(value) == str(requests[row["request_id"]][name])
        for row in logged_rows
        for name, value in row.items()
    )
    assert_ten_percent_sample(requests.values(), logged_ids)

"""Tests for operators on large and skewed data, checked against plain Python results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.helpers import at, create_df, collect_sorted_tuples
from trackflow.operators.alerts import AlertThreshold, detect_sustained_breaches
from trackflow.operators.co_occurrence import get_top_pairs
from trackflow.operators.distributions import (
    compute_column_quantiles,
    count_numeric_values,
    describe,
    compute_quantile_edges,
)
from trackflow.operators.folding import tree_aggregate
from trackflow.operators.lookup import Lookup
from trackflow.operators.ordering import (
    BLOCK_COLUMN,
    add_row_numbers,
    assign_ordered_blocks,
    add_running_sums,
)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_regular_join(spark, either_size, how):
    keys = (
        ["hot"] * 100
        + ["hot but unknown"] * 50
        + [None] * 50
        + [f"k{n}" for n in range(60)]
    )
    df = create_df(spark, enumerate(keys), "id int, key string")
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((f"k{n}", n) for n in range(0, 80, 2)),
    ]
    lookup_df = create_df(spark, lookup_rows, "key string, value int")
    assert collect_sorted_tuples(
        Lookup(lookup_df, ["key"]).attach(df, how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_spreads_hot_key_across_partitions(spark, tiny_limits):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = spark.range(4000, numPartitions=4).select(key.cast("int").alias("key"))
    joined_df = Lookup(
        spark.range(4000).toDF("key").withColumn("value", lit(1)), ["key"]
    ).attach(df)
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 0 AND value = 1")
        .groupBy("task")
        .count()
    )
    assert collect_sorted_tuples(partition_counts_df, "count") == [(500,)] * 4


def test_row_numbers_are_contiguous_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df, row_count = add_row_numbers(
            spark.range(1000), [desc("id")], "place", start=1
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert (row_count, collect_sorted_tuples(numbered_df)) == (
        1000,
        [(n, 1000 - n) for n in range(1000)],
    )


def test_skewed_group_is_split_into_balanced_blocks(spark, tiny_limits):
    df = spark.range(3200).withColumn(
        "group", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    blocked_df, num_blocks = assign_ordered_blocks(df, ["group"], ["id"])
    assert (
        blocked_df.groupBy("group", BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
        < 2 * 3200 / num_blocks
    )


def test_running_sums_span_blocks_and_handle_null_groups(spark, either_size):
    groups = {"hot": range(1, 200), None: range(5, 40), "single": [7]}
    df = create_df(
        spark,
        [(group, n) for group, values in groups.items() for n in values],
        "group string, n bigint",
    )
    expected = {
        (group, n, running_sum, sum(values))
        for group, values in groups.items()
        for n, running_sum in zip(values, accumulate(values))
    }
    assert (
        set(collect_sorted_tuples(add_running_sums(df, ["group"], ["n"], ["n"])))
        == expected
    )


def test_quantiles_match_numpy(spark, either_size):
    values = [*np.random.default_rng(1).normal(size=157).tolist(), *[0.25] * 80]
    probabilities = [Fraction(n, 7) for n in range(8)]
    actual = compute_column_quantiles(
        create_df(spark, [(v,) for v in [*values, None]], "x double"),
        "x",
        probabilities,
    )
    assert actual == pytest.approx(
        np.quantile(values, [float(p) for p in probabilities])
    )


@pytest.mark.parametrize(
    ("values", "edges"),
    [
        ([100, 200, 300], [140, 180, 220, 260]),
        ([1, 1, 1, 1, 5, 9], [5]),
        ([4, 4], []),
        ([], []),
    ],
)
def test_duplicate_quantile_edges_are_merged(spark, values, edges):
    assert compute_quantile_edges(
        create_df(spark, [(v,) for v in values], "x int"), "x", 5
    ) == pytest.approx(edges)


def test_stddev_is_numerically_stable(spark):
    df = create_df(
        spark,
        [("a", 1e12 + n) for n in (1, 2, 3)] + [("b", 0.1)] * 3 + [("c", 1.0)],
        "g string, x double",
    )
    stats_df = describe(count_numeric_values(df, "x", ["g"]), ["g"], {}, sample=True)
    assert collect_sorted_tuples(stats_df, "g", "std_value") == [
        ("a", 1.0),
        ("b", 0.0),
        ("c", None),
    ]


def test_top_pairs_are_not_limited_to_most_frequent_entries(spark):
    unique_pair_lists = [
        f"common {n}, partner {n} {i}" for n in range(200) for i in range(4)
    ]
    tag_lists = unique_pair_lists + ["x, y, z"] * 3 + ["x, y", "", None, "alone"]
    pair_counts = Counter(
        pair
        for text in tag_lists
        for pair in combinations(sorted((text or "").split(", ")), 2)
    )
    expected = sorted(pair_counts.items(), key=lambda item: (-item[1], item[0]))[:5]
    actual_df = get_top_pairs(
        create_df(spark, enumerate(tag_lists), "id int, tags string"), "id", "tags", 5
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (*pair, count) for pair, count in expected
    )


@pytest.mark.parametrize("n", [1, 4, 12])
def test_top_pairs_are_padded_with_singleton_pairs_in_sort_order(spark, n):
    # Exploding this list alone would produce 200 million pairs.
    long_list = ", ".join(f"m{i:05d}" for i in reversed(range(20_000)))
    tag_lists = [
        long_list,
        "y, z",
        "z, y, a",
        "b, a",
        "a, b",
        "a, b",
        "c, m00007",
        None,
    ]
    singleton_pairs = [
        ("a", "y"),
        ("a", "z"),
        ("c", "m00007"),
        *(("m00000", f"m{i:05d}") for i in range(1, 12)),
    ]
    expected = [("a", "b", 3), ("y", "z", 2), *((*pair, 1) for pair in singleton_pairs)]
    actual_df = get_top_pairs(
        create_df(spark, enumerate(tag_lists), "id int, tags string"), "id", "tags", n
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected[:n])


def test_breach_spanning_multiple_blocks_produces_one_alert(spark):
    seconds = range(3500, 3500 + 299 * 60, 299)
    readings = [
        ("m", at(1, second), 2.0 + (second == seconds[30])) for second in seconds
    ]
    short_breach = [("m", at(2, second), 5.0) for second in (0, 299)]
    df = create_df(
        spark, readings + short_breach, "metric string, ts timestamp, value double"
    )
    alerts_df = detect_sustained_breaches(df, ["metric"], [AlertThreshold("m", 1)])
    assert collect_sorted_tuples(alerts_df) == [
        ("m", at(1, 3500), at(1, seconds[2]), at(1, seconds[-1]), 60, 3.0)
    ]


def test_tree_aggregate_merges_partitions_and_recovers_from_task_failure(spark):
    def summarize(batches):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 3
        ):
            raise RuntimeError("This task is lost on purpose")
        for batch in batches:
            yield batch.num_rows, batch["id"].to_numpy().sum()

    assert tree_aggregate(spark.range(1000, numPartitions=20), summarize) == (
        1000,
        499_500,
    )

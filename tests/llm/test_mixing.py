"""Tests for source mixing by weighted fair queueing against a pure-Python simulation."""

from collections import Counter

import pytest

from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    in_order,
    edge_case_rows,
    generate_prose,
    split_words,
)
from trackflow.llm.mixing import cyclic_weights, named_weights, plan_mix

SOURCES = ["hot"] * 150 + ["B"] * 60 + ["é"] * 5 + [None] * 40 + ["😀"] * 45
ROWS = [
    (doc_id, generate_prose(doc_id, 1 + doc_id % 9), source)
    for doc_id, source in enumerate(SOURCES)
]


def expected_targets(sizes: dict, weights: dict) -> dict:
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            s: (budget - sum(targets.values()))
            * weight
            / sum(uncapped_weights.values())
            for s, weight in uncapped_weights.items()
        }
        if not (
            capped_targets := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if shares[source] > 3 * sizes[source]
            }
        ):
            return targets | shares
        targets |= capped_targets


def test_sources_approximate_targets_regardless_of_partitioning(spark, either_size):
    mix = plan_mix(documents(spark, ROWS), cyclic_weights([1, 2, 3]))
    report = collect_rows(mix.report())
    sizes, sampled_words = Counter(), Counter()
    for row in report:
        assert row["taken"] == row["uses"] * row["size"] <= 3 * row["size"]
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = expected_targets(sizes, {"B": 1, "hot": 2, "é": 3, "😀": 1, None: 2})
    assert {row["source"]: row["target"] for row in report} == pytest.approx(targets)
    assert (
        sampled_words == pytest.approx(targets, abs=18)
        and sampled_words["é"] == 3 * sizes["é"]
    )
    assert 0 <= sizes.total() - sampled_words.total() < 9
    repartitioned_mix = plan_mix(
        documents(spark, ROWS[::-1], partitions=5), cyclic_weights([1, 2, 3])
    )
    assert collect_sorted_tuples(repartitioned_mix.report()) == collect_sorted_tuples(
        mix.report()
    )


def test_schedule_is_sorted_by_virtual_finish_time(spark, either_size):
    weights = {"hot": 1, "B": 4, None: 2}
    mix = plan_mix(
        documents(spark, ROWS), named_weights(weights), budget=1000, epochs=2
    )
    schedule = collect_rows(mix.schedule.orderBy("offset"))
    scheduled_words = Counter()
    finish_time = 0.0
    for entry in schedule:
        source = SOURCES[entry["key"]["doc_id"]]
        assert entry["offset"] == scheduled_words.total()
        scheduled_words[source] += entry["size"]
        assert (
            finish_time
            <= (finish_time := entry["finish"])
            == scheduled_words[source] / weights[source]
        )
    assert 1000 - 9 < scheduled_words.total() <= 1000 and set(scheduled_words) == set(
        weights
    )
    assert [row["doc_id"] for row in collect_rows(mix.rows(in_order=True))] == [
        entry["key"]["doc_id"] for entry in schedule
    ]


def test_edge_case_rows_are_reported_and_sampled_unchanged(spark):
    rows = [*edge_case_rows(), *ROWS[140:160]]
    mix = plan_mix(documents(spark, rows), cyclic_weights([1, 2, 3]))
    report = collect_sorted_tuples(mix.report(), "doc_id", "source", "size", "uses")
    assert [row[:3] for row in report] == in_order(
        (row[0], row[2], len(split_words(row[1]))) for row in rows
    )
    assert all(num_uses == 0 for _, _, size, num_uses in report if size == 0)
    rows_by_key = {(row[0], row[2]): row for row in rows}
    expected_rows = [
        rows_by_key[doc_id, source]
        for doc_id, source, _, num_uses in report
        for _ in range(num_uses)
    ]
    assert collect_sorted_tuples(mix.rows()) == collect_sorted_tuples(
        documents(spark, expected_rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    mix = plan_mix(documents(spark, rows), cyclic_weights([1, 2, 3]))
    assert collect_sorted_tuples(mix.report(), "target", "taken") == [(0.0, 0)] * len(
        rows
    )
    assert mix.rows().count() == 0

"""Tests for exact deduplication against a dict-based reference implementation."""

from collections import defaultdict

import pytest

from tests.helpers import create_df, collect_sorted_tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    in_order,
    lower_ascii,
    edge_case_rows,
    get_physical_plan,
    generate_prose,
)
from trackflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)

ROWS = [
    *edge_case_rows(),
    *((i, "The same Text" if i % 2 else "the SAME text", "hot") for i in range(60)),
    *((100 + i, generate_prose(i % 40, 12), "a") for i in range(70)),
    (200, "É", "a"),
    (201, "é", "a"),
    (202, "é ", "a"),
]
DIGESTS = {"strong": sha256, "colliding": lambda content: bytes([len(content) % 3])}


def expected_duplicate_groups() -> list[list[tuple]]:
    rows_by_text = defaultdict(list)
    for row in in_order(ROWS):
        rows_by_text[lower_ascii(row[1])].append(row)
    return list(rows_by_text.values())


@pytest.mark.parametrize("digest", DIGESTS)
def test_groups_by_text_regardless_of_hash_collisions(spark, either_size, digest):
    groups_df = find_exact_duplicates(
        documents(spark, ROWS), salts=4, digest=DIGESTS[digest]
    )
    expected = [
        (row[0], group[-1][0], len(group), row[0] == group[-1][0])
        for group in expected_duplicate_groups()
        for row in group
    ]
    assert collect_sorted_tuples(groups_df.drop("digest")) == in_order(expected)


@pytest.mark.parametrize("digest", DIGESTS)
def test_keeps_one_unchanged_row_per_group(spark, digest):
    deduplicated_df = drop_exact_duplicates(
        documents(spark, ROWS), digest=DIGESTS[digest]
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        documents(spark, [group[-1] for group in expected_duplicate_groups()])
    )


def test_dedup_join_shuffles_each_side_once(spark, tiny_limits):
    deduplicated_df = drop_exact_duplicates(create_df(spark, ROWS, DOCUMENTS_SCHEMA))
    assert get_physical_plan(deduplicated_df).count("Exchange") == 2


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )

"""Counting, ranking and encoding the entries of comma-separated list columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    isnotnull,
    lit,
    sort_array,
)

from trackflow.functions.text import parse_entries, pieces
from trackflow.operators.lookup import Lookup
from trackflow.operators.ordering import collect_top_k, add_row_numbers, top_k_per_group
from trackflow.sources.workspace import materialize_with_aggregates


def frequency_order() -> list[Column]:
    """Return the sort order for all entry rankings: descending track count, with ties broken by code point."""
    return [desc("tracks"), asc("entry")]


def explode_lists(
    df: DataFrame,
    list_cols: Sequence[str],
    keep_cols: Sequence[str],
    outer: bool = False,
) -> DataFrame:
    """Explode lists into (list_name, entry) rows. With ``outer``, an empty list yields one row with a null entry."""
    explode = explode_outer if outer else F.explode
    unpivoted = df.unpivot(list(keep_cols), list(list_cols), "list_name", "list_text")
    return unpivoted.select(
        *keep_cols, "list_name", explode(parse_entries("list_text")).alias("entry")
    )


def count_entries(df: DataFrame, items: Column) -> DataFrame:
    """Count the ``tracks`` containing each ``entry``, given an array column of distinct items."""
    return (
        df.select(F.explode(items).alias("entry"))
        .groupBy("entry")
        .agg(count("*").alias("tracks"))
    )


def collect_top_entries(counts: DataFrame, n: int) -> dict[str, int]:
    """Collect the top ``n`` entries from :func:`count_entries` with their counts, most frequent first."""
    top_entries = collect_top_k(counts.select("entry", "tracks"), frequency_order(), n)
    return dict(zip(top_entries["entry"], top_entries["tracks"]))


def get_top_entries_by_group(
    df: DataFrame, group_col: str, list_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` most frequent entries of each list column for each non-null group."""
    exploded = explode_lists(df.filter(isnotnull(group_col)), list_cols, [group_col])
    counts = exploded.groupBy(group_col, "list_name", "entry").agg(
        count("*").alias("tracks")
    )
    return top_k_per_group(counts, [group_col, "list_name"], frequency_order(), n)


def rank_by_frequency(df: DataFrame, list_col: str) -> DataFrame:
    """Rank all entries of a list column by descending count, starting at 1."""
    return add_row_numbers(
        count_entries(df, parse_entries(list_col)), frequency_order(), "place", start=1
    )[0]


def popularity(df: DataFrame, list_col: str) -> DataFrame:
    """Return each ``item`` of a list column with its ``mentions`` and its share of all mentions."""
    counts, totals = materialize_with_aggregates(
        count_entries(df, parse_entries(list_col)), mentions=F.sum("tracks")
    )
    share = col("tracks") / lit(totals["mentions"])
    return counts.select(
        col("entry").alias("item"),
        col("tracks").alias("mentions"),
        share.alias("popularity"),
    )


def build_sorted_vocabulary(df: DataFrame, items: Column) -> tuple[DataFrame, int]:
    """Return the vocabulary with a zero-based ``entry_index`` in code point order, and its size."""
    return add_row_numbers(count_entries(df, items), ["entry"], "entry_index")


def multi_hot_encode(df: DataFrame, id_col: str, list_col: str) -> DataFrame:
    """Encode each list as a sparse binary vector over the full vocabulary, with sorted ``indices`` and a ``width``."""
    vocabulary, vocabulary_size = build_sorted_vocabulary(df, parse_entries(list_col))
    exploded = df.select(id_col, explode_outer(parse_entries(list_col)).alias("entry"))
    indexed = Lookup(vocabulary, ["entry"], uses="tracks").attach(exploded)
    indices = sort_array(collect_list("entry_index")).alias("indices")
    return (
        indexed.groupBy(id_col)
        .agg(indices)
        .withColumn("width", lit(vocabulary_size).cast("long"))
    )


def add_one_hot_columns(
    df: DataFrame, list_col: str, vocabulary: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Add one 0/1 indicator column per entry of a small, known vocabulary."""
    indicators = {
        f"{prefix}{entry}": array_contains("_entries", entry).cast("int")
        for entry in sorted(vocabulary)
    }
    return (
        df.withColumn("_entries", parse_entries(list_col))
        .withColumns(indicators)
        .drop("_entries")
    )


def build_label_matrix(
    df: DataFrame, id_col: str, list_col: str, trim: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the binary label matrix's nonzero entries as (row ID, label, label_index), and its indexed vocabulary.

    Without ``trim``, labels are the raw comma-separated tokens, so ' B' and 'B' are distinct.
    """
    labels = parse_entries(list_col) if trim else array_distinct(pieces(list_col))
    vocabulary = build_sorted_vocabulary(df, labels)[0].toDF(
        "label", "tracks", "label_index"
    )
    indexed = Lookup(vocabulary, ["label"], uses="tracks").attach(
        df.select(id_col, F.explode(labels).alias("label"))
    )
    return indexed.select(id_col, "label", "label_index"), vocabulary

"""Find the most frequently co-occurring pairs of list entries without counting all pairs.

A pair is never more frequent than its rarer entry, so only pairs of the most frequent entries are counted. This
candidate set grows until every excluded entry is rarer than the last pair in the result. Pairs that occur once all
tie, so they fill any remaining slots in code point order, which requires only the first few entries of each list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from trackflow.functions.text import parse_entries
from trackflow.operators.entries import frequency_order, count_entries
from trackflow.operators.lookup import Lookup
from trackflow.operators.ordering import add_row_numbers
from trackflow.sources.workspace import materialize, materialize_with_aggregates

_INITIAL_CANDIDATES = 128
_MAX_GROWTH_FACTOR = 8
_PAIR_COLUMNS = ("entry_a", "entry_b")


def get_top_pairs(df: DataFrame, id_col: str, list_col: str, n: int) -> DataFrame:
    """Return the exact ``n`` most frequent pairs as (entry_a, entry_b, tracks), breaking ties by code point."""
    lists = materialize(
        df.select(id_col, parse_entries(list_col).alias("items"))
    ).filter(size("items") > 1)
    repeated_entries = count_entries(lists, col("items")).filter("tracks > 1")
    ranked_entries, _ = add_row_numbers(
        repeated_entries, frequency_order(), "entry_rank"
    )
    num_candidates = _INITIAL_CANDIDATES
    while True:
        pair_counts = _count_candidate_pairs(
            lists, id_col, ranked_entries.filter(col("entry_rank") < num_candidates)
        ).filter("tracks > 1")
        top_pairs, stats = materialize_with_aggregates(
            _limit_by_frequency(pair_counts, n),
            pairs=count("*"),
            fewest=F.min("tracks"),
        )
        has_n_pairs = stats["pairs"] == n
        required_candidates = (
            ranked_entries.filter(col("tracks") >= stats["fewest"])
            if has_n_pairs
            else ranked_entries
        ).count()
        if required_candidates <= num_candidates:
            return (
                top_pairs
                if has_n_pairs
                else _pad_with_singleton_pairs(top_pairs, lists, n)
            )
        num_candidates = min(required_candidates, num_candidates * _MAX_GROWTH_FACTOR)


def _limit_by_frequency(pair_counts: DataFrame, n: int) -> DataFrame:
    return pair_counts.orderBy(desc("tracks"), *_PAIR_COLUMNS).limit(n)


def _pad_with_singleton_pairs(
    repeated_pairs: DataFrame, lists: DataFrame, n: int
) -> DataFrame:
    """Pad ``repeated_pairs`` to ``n`` rows. A sorted list's first ``n`` pairs use only its first ``n + 1`` entries."""
    prefixes = lists.select(F.slice(sort_array("items"), 1, n + 1).alias("items"))
    candidate_pairs = repeated_pairs.union(
        _explode_pairs(prefixes).select(*_PAIR_COLUMNS, lit(1))
    )
    return _limit_by_frequency(
        candidate_pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("tracks").alias("tracks")), n
    )


def _explode_pairs(lists: DataFrame) -> DataFrame:
    exploded = lists.select("*", posexplode("items").alias("at", "entry_a"))
    return exploded.withColumn(
        "entry_b", explode(F.slice("items", col("at") + 2, size("items")))
    )


def _count_candidate_pairs(
    lists: DataFrame, id_col: str, candidates: DataFrame
) -> DataFrame:
    """Count pairs of entries in ``candidates``. Lists with the same candidate entries are expanded only once."""
    exploded = lists.select(id_col, explode("items").alias("entry"))
    matched = Lookup(candidates, ["entry"], uses="tracks").attach(exploded, "inner")
    filtered_lists = matched.groupBy(id_col).agg(
        sort_array(collect_list("entry")).alias("items")
    )
    distinct_lists = filtered_lists.filter(size("items") > 1).groupBy("items").count()
    return (
        _explode_pairs(distinct_lists)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("tracks"))
    )

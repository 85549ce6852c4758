"""Data profiling and data quality summaries for a track catalogue."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    contains,
    count_if,
    covar_pop,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StructField

from trackflow.functions import quoted
from trackflow.functions.numeric import (
    INFINITY_TEXT,
    null_to_zero,
    parse_number,
    sum_if,
)
from trackflow.functions.text import (
    parse_entries,
    has_entries,
    identity_key,
    pieces,
    trim_entry,
)
from trackflow.functions.vectors import array_literal
from trackflow.operators.distributions import (
    QUARTILES,
    compute_column_quantiles,
    count_column_values,
    describe,
    iqr_bounds,
    compute_quantiles,
)
from trackflow.operators.entries import count_entries, collect_top_entries
from trackflow.operators.lookup import Lookup
from trackflow.operators.ordering import top_k_per_group
from trackflow.sources.workspace import materialize, materialize_with_aggregates

MAX_PLAUSIBLE_VALUE = 1e18


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "value")


def _aggregate_by_key(
    df: DataFrame, key: str, all_keys: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key``, with a row for every element of ``all_keys`` even if it has no values."""
    keys = df.sparkSession.range(1, numPartitions=1).select(
        explode(all_keys).alias(key)
    )
    return df.unionByName(keys, allowMissingColumns=True).groupBy(key).agg(*aggregates)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type and counts of non-null, null, non-finite and implausibly large values."""

    def build_profile(position: int, field: StructField) -> Column:
        column = quoted(field.name)
        magnitude = (
            F.abs(column.cast("double"))
            if isinstance(field.dataType, NumericType)
            else lit(0.0)
        )
        return struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            F.count(column).alias("non_null_count"),
            count_if(column.isNull()).alias("null_count"),
            count_if(magnitude >= math.inf).alias("not_finite"),
            count_if((magnitude > MAX_PLAUSIBLE_VALUE) & (magnitude < math.inf)).alias(
                "too_large"
            ),
        )

    profiles = (
        build_profile(position, field)
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, empty and distinct counts and length statistics for each text column."""
    keys = [
        "column_name",
        identity_key("value").alias("key"),
        F.length("value").alias("length"),
    ]
    length, count = col("length"), col("count")
    return _aggregate_by_key(
        _unpivot_columns(df, columns).groupBy(*keys).count(),
        "column_name",
        array_literal(columns, "string"),
        null_to_zero(F.sum(count)).alias("row_count"),
        sum_if(length.isNull(), count).alias("null_count"),
        sum_if(length == 0, count).alias("empty_count"),
        F.count(length).alias("distinct_count"),
        try_divide(F.sum(length * count), sum_if(length.isNotNull(), count)).alias(
            "mean_length"
        ),
        F.max(length).alias("max_length"),
    )


def get_top_values(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` most frequent non-null values of each column, breaking ties by code point."""
    counts = (
        _unpivot_columns(df, columns)
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("tracks"))
    )
    top_values = top_k_per_group(counts, ["column_name"], [desc("tracks"), "value"], n)
    return top_values.select("column_name", "place", "value", "tracks")


def count_list_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's comma-separated tokens: total, distinct, and distinct after trimming."""
    tokens = _unpivot_columns(df, columns).select(
        "column_name", explode(pieces("value")).alias("piece")
    )
    trimmed_counts = (
        tokens.groupBy("column_name", "piece")
        .count()
        .groupBy("column_name", trim_entry("piece").alias("trimmed"))
        .agg(F.sum("count").alias("pieces"), F.count("*").alias("spellings"))
    )
    return _aggregate_by_key(
        trimmed_counts,
        "column_name",
        array_literal(columns, "string"),
        null_to_zero(F.sum("pieces")).alias("pieces"),
        null_to_zero(F.sum("spellings")).alias("distinct_pieces"),
        F.count("trimmed").alias("distinct_trimmed"),
    )


def check_data_quality(tracks: DataFrame, id_column: str) -> DataFrame:
    """Return one row counting duplicate rows, complete rows, invalid playcounts and separator-only lists."""
    data_columns = [name for name in tracks.columns if name != id_column]
    playcount = col("_number")
    checks = {
        "complete_rows": reduce(and_, map(isnotnull, data_columns)),
        "not_numeric": isnotnull("playcount") & playcount.isNull(),
        "infinite": col("playcount").rlike(INFINITY_TEXT),
        "negative": playcount < 0,
        "too_large": F.abs(playcount) > MAX_PLAUSIBLE_VALUE,
        "hollow_tags": (col("tags") != "") & ~has_entries("tags"),
        "hollow_similar_tracks": (col("similar_tracks") != "")
        & ~has_entries("similar_tracks"),
    }
    distinct_rows = (
        tracks.withColumn("_number", parse_number("playcount"))
        .groupBy(
            *map(identity_key, data_columns),
            *(check.alias(name) for name, check in checks.items()),
        )
        .count()
    )
    return distinct_rows.agg(
        null_to_zero(F.sum("count")).alias("row_count"),
        null_to_zero(F.sum("count") - F.count("*")).alias("duplicate_rows"),
        *(sum_if(col(name), "count").alias(name) for name in checks),
    )


def rank_artists(tracks: DataFrame, by_tracks: int, by_playcount: int) -> DataFrame:
    """Return the top artists by track count and by mean ``playcount``, which must be numeric."""
    artist_stats = (
        tracks.filter(isnotnull("artist"))
        .groupBy("artist")
        .agg(F.count("*").alias("tracks"), avg("playcount").alias("mean_playcount"))
    )
    artists, totals = materialize_with_aggregates(
        artist_stats, singles=count_if(col("tracks") == 1)
    )

    def get_top_artists(ranking: str, metric: str, n: int) -> DataFrame:
        top = artists.filter(isnotnull(metric)).orderBy(desc(metric), "artist").limit(n)
        return top.withColumns(
            {"ranking": lit(ranking), "figure": col(metric).cast("double")}
        )

    combined = get_top_artists("tracks", "tracks", by_tracks).union(
        get_top_artists("playcount", "mean_playcount", by_playcount)
    )
    ranked = top_k_per_group(
        combined, ["ranking"], [desc("figure"), "artist"], max(by_tracks, by_playcount)
    )
    single_track_count = (
        lit(totals["singles"]).cast("long").alias("single_track_artists")
    )
    return ranked.select("ranking", "place", *artists.columns, single_track_count)


def compute_top_tag_means(tracks: DataFrame, n: int) -> DataFrame:
    """Return the mean numeric ``playcount`` for the ``n`` most frequent tags, matching tracks by substring."""
    top_tags = collect_top_entries(count_entries(tracks, parse_entries("tags")), n)
    tags = array_literal(
        [{"tag": tag, "listed_by": count} for tag, count in top_tags.items()],
        "struct<tag: string, listed_by: bigint>",
    )
    matches = tracks.select(
        "playcount", inline(F.filter(tags, lambda item: contains("tags", item["tag"])))
    )
    return matches.groupBy("tag", "listed_by").agg(
        F.count("*").alias("matched"), avg("playcount").alias("mean_playcount")
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each numeric column, even if empty."""
    stats = describe(
        materialize(count_column_values(df, columns)),
        ["feature"],
        QUARTILES,
        sample=True,
    )
    aggregates = (
        F.max(name).alias(name)
        for name in ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")
    )
    return _aggregate_by_key(
        stats,
        "feature",
        array_literal(columns, "string"),
        null_to_zero(F.max("n")).alias("n"),
        *aggregates,
    )


def outliers(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is outside the IQR bounds, adding the ``side`` and both bounds."""
    quartiles = compute_column_quantiles(df, column, [QUARTILES["q1"], QUARTILES["q3"]])
    lower, upper = (
        lit(bound).cast("double")
        for bound in (iqr_bounds(*quartiles) if quartiles else (None, None))
    )
    side = when(col(column) < lower, "low").when(col(column) > upper, "high")
    return df.withColumns(
        {"side": side, "lower_fence": lower, "upper_fence": upper}
    ).filter(isnotnull("side"))


def compute_box_plot_stats(
    counts: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group from value counts. Reads ``counts`` twice."""
    quartiles = compute_quantiles(counts, group_columns, QUARTILES).select(
        *group_columns, *QUARTILES
    )
    in_bounds = col("number").between(*iqr_bounds(col("q1"), col("q3")))
    stats = (
        Lookup(quartiles, group_columns)
        .attach(counts, "inner")
        .groupBy(*quartiles.columns)
        .agg(
            F.sum("n").alias("tracks"),
            F.min(when(in_bounds, col("number"))).alias("low_whisker"),
            F.max(when(in_bounds, col("number"))).alias("high_whisker"),
            sum_if(~in_bounds, "n").alias("outliers"),
        )
    )
    return stats.select(
        *group_columns, "tracks", "low_whisker", *QUARTILES, "high_whisker", "outliers"
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both columns are non-null; null if either is constant."""
    pairs = list(combinations(sorted(columns), 2))
    stack_args = ", ".join(
        f"{index}, double(`{a}`), double(`{b}`)" for index, (a, b) in enumerate(pairs)
    )
    values = df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    ).dropna()
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = when(
        has_variance, try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    )
    pair_ids = array_literal(range(len(pairs)), "int")
    correlations = _aggregate_by_key(
        values, "pair", pair_ids, F.count("a").alias("n"), pearson.alias("correlation")
    )
    names = array_literal(pairs, "array<string>")[col("pair")]
    return correlations.select(
        names[0].alias("feature_a"), names[1].alias("feature_b"), "n", "correlation"
    )

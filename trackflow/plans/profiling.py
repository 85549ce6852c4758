"""Exploratory summaries of the catalogue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, posexplode, xxhash64

from trackflow.functions.numeric import parse_number
from trackflow.functions.text import has_entries
from trackflow.operators import profiling
from trackflow.operators.co_occurrence import get_top_pairs
from trackflow.operators.distributions import (
    HISTOGRAM_BINS,
    count_column_values,
    count_numeric_values,
    compute_histogram,
)
from trackflow.operators.entries import rank_by_frequency
from trackflow.operators.features import add_count_features, add_derived_features
from trackflow.operators.ordering import top_k_per_group
from trackflow.plans import JobResult, finish_job
from trackflow.session import run_concurrently
from trackflow.sources.datasets import write_and_reload, read_dataset, repartition_scan
from trackflow.sources.schemas import LIST_COLUMNS, TEXT_COLUMNS, TRACK_INPUTS_SCHEMA
from trackflow.sources.tables import load_for_parsing, load_table, get_table_path
from trackflow.sources.workspace import (
    materialize,
    materialize_with_count,
    get_unique_run_dir,
)

DESCRIBED_FEATURES = ("playcount", "log_playcount", "num_tags", "num_similar_tracks")
CORRELATED_FEATURES = (
    *DESCRIBED_FEATURES,
    "high_tag_count",
    "log_playcount_x_num_tags",
    "log_playcount_x_num_similar_tracks",
)
MAX_OUTLIER_EXAMPLES = 5


def _load_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_derived_features(
        add_count_features(load_for_parsing(spark, data_dir, "raw_tracks"))
    )


def _load_playcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_tracks").withColumn(
        "playcount", parse_number("playcount")
    )


def run_list_summary(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write the full frequency rankings of tags and similar tracks, joined and ordered by rank."""
    tracks = repartition_scan(read_dataset(spark, input_path, TRACK_INPUTS_SCHEMA))
    tag_ranks, similar_ranks = run_concurrently(
        spark,
        lambda: rank_by_frequency(tracks, "tags").toDF("tag", "tag_count", "place"),
        lambda: rank_by_frequency(tracks, "similar_tracks").toDF(
            "similar_track", "similar_count", "place"
        ),
    )
    summary = tag_ranks.join(similar_ranks, "place", "full").fillna("").orderBy("place")
    return finish_job("list summary", write_and_reload(summary, output_path))


def run_outlier_report(spark: SparkSession, input_path: str) -> JobResult:
    """Detect playcount outliers using the IQR rule and report their count with a few examples."""
    tracks = read_dataset(
        spark,
        input_path,
        "track_id bigint, name string, artist string, playcount string",
    )
    parsed_tracks = tracks.withColumn("playcount", parse_number("playcount"))
    outliers, count = materialize_with_count(
        profiling.outliers(parsed_tracks, "playcount")
    )
    examples = (
        outliers.orderBy(xxhash64("track_id"))
        .select("name", "artist", "playcount")
        .take(MAX_OUTLIER_EXAMPLES)
    )
    return finish_job(
        "outlier report",
        outliers,
        outliers=count,
        examples=[row.asDict() for row in examples],
    )


def summarize_tags_and_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags and similar tracks by descending frequency and join them on rank."""
    output_path = f"{get_unique_run_dir(spark, 'summary')}/summary.csv"
    return run_list_summary(
        spark, get_table_path(data_dir, "raw_tracks"), output_path
    ).table


def playcount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks whose playcount is an outlier under the IQR rule."""
    return run_outlier_report(spark, get_table_path(data_dir, "raw_tracks")).table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty and distinct counts and length statistics for each text column of the raw catalogue."""
    tracks = load_for_parsing(spark, data_dir, "raw_tracks")
    return profiling.profile_text_columns(tracks, tracks.drop("track_id").columns)


def catalogue_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, complete and invalid rows in the training and serving data."""

    def run_checks(data_type: str, table: str, id_column: str) -> DataFrame:
        counts = profiling.check_data_quality(
            load_for_parsing(spark, data_dir, table), id_column
        )
        return counts.select(lit(data_type).alias("data_type"), "*")

    return run_checks("train", "raw_tracks", "track_id").union(
        run_checks("serving", "serving_tracks", "serving_id")
    )


def top_column_values(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the most frequent unsplit values of each text column to reveal duplicated lists and placeholders."""
    return profiling.get_top_values(
        load_table(spark, data_dir, "raw_tracks"), [*TEXT_COLUMNS, "album"], n
    )


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 artists by track count, the top 20 by mean playcount, and the single-track artist count."""
    return profiling.rank_artists(
        _load_playcounts(spark, data_dir), by_tracks=10, by_playcount=20
    )


def top_tag_playcounts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Compute the mean playcount of tracks matching each of the ``n`` most frequent tags by substring."""
    return profiling.compute_top_tag_means(_load_track_features(spark, data_dir), n)


def entry_co_occurrence(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the tag pairs and similar-track pairs that co-occur most often in the same list."""
    tracks = load_for_parsing(spark, data_dir, "raw_tracks")

    def get_column_pairs(column: str) -> DataFrame:
        return get_top_pairs(tracks, "track_id", column, n).withColumn(
            "list_name", lit(column)
        )

    tags, similar = run_concurrently(
        spark,
        lambda: get_column_pairs("tags"),
        lambda: get_column_pairs("similar_tracks"),
    )
    ranked_pairs = top_k_per_group(
        tags.union(similar), ["list_name"], [desc("tracks"), "entry_a", "entry_b"], n
    )
    return ranked_pairs.select("list_name", "place", "entry_a", "entry_b", "tracks")


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct comma-separated tokens in each text column to size the text features."""
    return profiling.count_list_tokens(
        load_for_parsing(spark, data_dir, "raw_tracks"), TEXT_COLUMNS
    )


def describe_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of playcounts and list lengths."""
    return profiling.describe_columns(
        _load_track_features(spark, data_dir), DESCRIBED_FEATURES
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms of playcounts and list lengths."""

    def get_edge(edge_index: Column) -> Column:
        return col("low") + edge_index * (col("high") - col("low")) / bins

    counts = materialize(
        count_column_values(_load_track_features(spark, data_dir), DESCRIBED_FEATURES)
    )
    per_bin = compute_histogram(counts, ["feature"], bins).select(
        "*", posexplode("bin_counts").alias("bin", "tracks")
    )
    return per_bin.select(
        "feature",
        "bin",
        get_edge(col("bin")).alias("low_edge"),
        get_edge(col("bin") + 1).alias("high_edge"),
        "tracks",
    )


def playcount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute playcount box plot statistics for tracks with and without tags, and with and without similar tracks."""
    flags = [
        has_entries(column).cast("int").alias(f"has_{column}")
        for column in LIST_COLUMNS
    ]
    flagged = _load_playcounts(spark, data_dir).unpivot(
        "playcount", flags, "flag", "flag_value"
    )
    group_keys = ["flag", "flag_value"]
    return profiling.compute_box_plot_stats(
        materialize(count_numeric_values(flagged, "playcount", group_keys)), group_keys
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric track features to identify redundant ones."""
    return profiling.compute_correlations(
        _load_track_features(spark, data_dir), CORRELATED_FEATURES
    )

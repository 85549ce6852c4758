"""Training data preparation: label encoding, dataset splitting and feature scaling."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, size, sort_array

from trackflow.config import Config
from trackflow.functions.sampling import SPLITS, TRAIN, assign_split
from trackflow.operators.entries import (
    build_label_matrix,
    popularity,
    build_sorted_vocabulary,
)
from trackflow.operators.features import add_statistics_inputs
from trackflow.operators.scaling import Scaler
from trackflow.operators.splitting import assign_exact_splits
from trackflow.plans import JobResult, finish_job
from trackflow.session import run_concurrently
from trackflow.sources.datasets import (
    open_dataset,
    read_dataset,
    repartition_scan,
    write_dataset,
)
from trackflow.sources.filesystem import write_json
from trackflow.sources.schemas import ITEM_POPULARITY_SCHEMA, TRACK_INPUTS_SCHEMA
from trackflow.sources.tables import load_table, get_table_path
from trackflow.sources.workspace import materialize_with_aggregates, get_unique_run_dir

SCALED_FEATURES = ("log_playcount", "num_tags", "num_similar_tracks")


def run_data_preparation(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    config_path: str | None = None,
) -> JobResult:
    """Write scaled features partitioned by subset, along with the scaler parameters and label vocabulary.

    The scaler is fitted on the training set only.
    """
    split_config = Config.load(spark, config_path).split
    tracks = add_statistics_inputs(
        repartition_scan(read_dataset(spark, input_path, TRACK_INPUTS_SCHEMA))
    ).select(
        "track_id",
        "name",
        assign_split("track_id", **asdict(split_config)).alias("subset"),
        "log_playcount",
        size("tag_list").alias("num_tags"),
        size("similar_list").alias("num_similar_tracks"),
        sort_array("similar_list").alias("labels"),
    )
    tracks, split_counts = materialize_with_aggregates(
        tracks, **{name: count_if(col("subset") == name) for name in SPLITS}
    )

    def write_splits() -> DataFrame:
        scaler = Scaler.fit(tracks.filter(col("subset") == TRAIN), SCALED_FEATURES)
        write_json(spark, f"{output_folder}/scaling.json", asdict(scaler))
        scaled_columns = (
            scaler.scale(name).alias(f"scaled_{name}") for name in SCALED_FEATURES
        )
        prepared_df = tracks.select(
            "track_id", "name", "subset", *scaled_columns, "labels"
        )
        write_dataset(
            prepared_df, f"{output_folder}/sets.parquet", partition_by=["subset"]
        )
        return prepared_df

    def write_labels() -> None:
        vocabulary = build_sorted_vocabulary(tracks, col("labels"))[0].toDF(
            "label", "tracks", "label_index"
        )
        write_dataset(vocabulary, f"{output_folder}/labels.parquet")

    prepared_df, _ = run_concurrently(spark, write_splits, write_labels)
    return finish_job("data preparation", prepared_df, **split_counts)


def run_label_encoding(
    spark: SparkSession, input_path: str, vocabulary_path: str, trim: bool = False
) -> JobResult:
    """Build the sparse label matrix of similar tracks and save its indexed vocabulary."""
    tracks = repartition_scan(read_dataset(spark, input_path, TRACK_INPUTS_SCHEMA))
    label_matrix, vocabulary = build_label_matrix(
        tracks, "track_id", "similar_tracks", trim
    )
    write_dataset(vocabulary, vocabulary_path)
    return finish_job("label encoding", label_matrix)


def run_popularity(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write each title's share of all similar-track mentions, for use in novelty scoring."""
    write_dataset(
        popularity(
            repartition_scan(read_dataset(spark, input_path, TRACK_INPUTS_SCHEMA)),
            "similar_tracks",
        ),
        output_path,
    )
    return finish_job(
        "popularity", open_dataset(spark, output_path, ITEM_POPULARITY_SCHEMA)
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's subset, scaled features and sorted labels."""
    return run_data_preparation(
        spark,
        get_table_path(data_dir, "raw_tracks"),
        get_unique_run_dir(spark, "training-data"),
    ).table


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero entries of the binary matrix of tracks by similar-track labels."""
    vocabulary_path = f"{get_unique_run_dir(spark, 'labels')}/labels.parquet"
    return run_label_encoding(
        spark, get_table_path(data_dir, "raw_tracks"), vocabulary_path
    ).table


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's similar-track mention count and its share of all mentions."""
    output_path = f"{get_unique_run_dir(spark, 'popularity')}/popularity.json"
    return run_popularity(
        spark, get_table_path(data_dir, "raw_tracks"), output_path
    ).table


def split_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of tracks into train, validation and test sets of exact sizes."""
    return assign_exact_splits(
        load_table(spark, data_dir, "raw_tracks"),
        "track_id",
        **asdict(Config.of().split),
    )

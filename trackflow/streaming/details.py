"""Maintain each track's latest tags and similar tracks from a stream of saved responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from trackflow.operators.ingestion import (
    TRACK_KEY,
    get_latest_details,
    parse_detail_responses,
    response_error_reason,
)
from trackflow.plans import JobResult, finish_job
from trackflow.sources.keyed_table import KeyedTable
from trackflow.sources.tables import get_table_path
from trackflow.sources.workspace import get_unique_run_dir
from trackflow.streaming.runner import CATCH_UP, StreamJob, StreamOptions, in_batches

TRACK_DETAILS_SCHEMA = "name string, artist string, tags array<string>, similar_tracks array<string>, responses bigint, failures bigint"


def run_detail_stream(
    spark: SparkSession,
    responses_path: str,
    output_folder: str,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Upsert each track's latest valid tags and similar tracks, and quarantine invalid responses with the reason."""
    table = KeyedTable(
        spark, f"{output_folder}/track_details", TRACK_DETAILS_SCHEMA, TRACK_KEY
    )
    job = StreamJob(spark, output_folder, options)
    details = get_latest_details(
        parse_detail_responses(
            job.follow(responses_path, "detail_responses", for_parsing=True)
        )
    )
    validated_df = job.follow(responses_path, "detail_responses").withColumn(
        "problem", response_error_reason()
    )
    error_writer = validated_df.filter(isnotnull("problem")).writeStream.format(
        "parquet"
    )
    job.run(
        details=in_batches(details, table.upsert),
        unusable=error_writer.option("path", f"{output_folder}/unusable.parquet"),
    )
    return finish_job("detail stream", table.read())


def stream_track_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's latest tags, similar tracks and failed response count."""
    return run_detail_stream(
        spark,
        get_table_path(data_dir, "detail_responses"),
        get_unique_run_dir(spark, "details"),
    ).table

"""Daily drift monitoring against stored statistics, so that old request logs can be deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from trackflow.functions.time import utc_day
from trackflow.operators import baselines
from trackflow.operators.baselines import (
    DAILY_STATISTICS_SCHEMA,
    DAY_FEATURE_KEYS,
    MODEL_DAY_KEYS,
)
from trackflow.operators.drift import DRIFT_THRESHOLD
from trackflow.operators.requests import RequestProfile, deduplicate_requests
from trackflow.plans import JobResult, finish_job
from trackflow.session import run_concurrently
from trackflow.sources.keyed_table import KeyedTable
from trackflow.sources.metric_table import append_points
from trackflow.sources.request_log import read_requests
from trackflow.sources.tables import get_table_path
from trackflow.sources.workspace import materialize, get_unique_run_dir

RETRAINING_REQUEST_SCHEMA = (
    "model_name string, utc_day date, feature_drift double, prediction_drift double"
)


def get_statistics_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the table of statistics for every model and day processed so far."""
    return KeyedTable(
        spark,
        f"{store_dir}/daily_statistics",
        DAILY_STATISTICS_SCHEMA,
        DAY_FEATURE_KEYS,
    )


def get_retraining_request_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the table with one row per model and day on which drift triggered retraining."""
    return KeyedTable(
        spark,
        f"{store_dir}/retraining_requests",
        RETRAINING_REQUEST_SCHEMA,
        MODEL_DAY_KEYS,
    )


def run_baseline_monitoring(
    spark: SparkSession,
    requests_path: str,
    store_dir: str,
    threshold: float = DRIFT_THRESHOLD,
) -> JobResult:
    """Compare each logged day with the model's most recent prior day, even if that day's log has been deleted.

    Drift is appended to the store's metric table, and drift above ``threshold`` writes a retraining request. A day
    is reported and stored again only if its request count in the log exceeds the stored count, so neither a rerun nor
    a few late-arriving rows change it. Statistics are upserted last, so the next run completes an interrupted one.
    """
    scores = col("response.similar_tracks.score").alias("scores")
    request_log = read_requests(spark, requests_path).withColumn(
        "utc_day", utc_day("ts")
    )
    requests = materialize(
        deduplicate_requests(
            request_log.select("request_id", *MODEL_DAY_KEYS, "request", scores)
        )
    )
    profile, score_distribution = run_concurrently(
        spark,
        lambda: RequestProfile.of(requests, MODEL_DAY_KEYS),
        lambda: materialize(baselines.compute_score_distribution(requests)),
    )
    current_stats = materialize(baselines.daily_statistics(profile, score_distribution))
    table = get_statistics_table(spark, store_dir)

    stored_stats = table.read()
    stored_counts = stored_stats.filter(isnull("feature")).select(
        *MODEL_DAY_KEYS, col("n").alias("stored")
    )
    daily_counts = current_stats.filter(isnull("feature")).join(
        stored_counts, MODEL_DAY_KEYS, "left"
    )
    updated_days = daily_counts.filter(
        isnull("stored") | (col("n") > col("stored"))
    ).select(*MODEL_DAY_KEYS)

    def filter_updated_days(df: DataFrame) -> DataFrame:
        return df.join(updated_days, MODEL_DAY_KEYS, "left_semi")

    merged_stats = stored_stats.join(updated_days, MODEL_DAY_KEYS, "left_anti").union(
        filter_updated_days(current_stats)
    )
    baseline_stats = materialize(baselines.get_baselines(current_stats, merged_stats))
    feature_drift = materialize(
        baselines.compute_feature_drift(profile, current_stats, baseline_stats)
    )
    daily_drift = materialize(
        baselines.evaluate_daily_drift(
            current_stats, baseline_stats, feature_drift, threshold
        )
    )
    points = filter_updated_days(
        baselines.build_daily_metric_points(daily_drift, feature_drift)
    )
    run_concurrently(
        spark,
        lambda: append_points(
            points, f"{store_dir}/metric_points.parquet", labels=["feature"]
        ),
        lambda: get_retraining_request_table(spark, store_dir).insert_new(
            daily_drift.filter("retrain")
        ),
    )
    table.upsert(
        filter_updated_days(current_stats),
        replacing=None if table.is_new() else filter_updated_days(stored_stats),
    )
    return finish_job("baseline monitoring", daily_drift)


def monitor_against_stored_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily feature, prediction and schema drift against its prior day's stored statistics."""
    return run_baseline_monitoring(
        spark,
        get_table_path(data_dir, "request_logs"),
        get_unique_run_dir(spark, "baselines"),
    ).table

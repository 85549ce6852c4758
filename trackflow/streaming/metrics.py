"""Windowed aggregates, latest gauge values and alerts from the stream of metric points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from trackflow.functions.time import DAY
from trackflow.operators import alerts
from trackflow.operators.alerts import (
    MAX_GAP_SECONDS,
    SUSTAINED_BREACH_SCHEMA,
    SUSTAINED_SECONDS,
    AlertThreshold,
    readings,
)
from trackflow.operators.gauges import (
    ALIGNMENT_SECONDS,
    GAUGE,
    aligned_windows,
    finite_points,
    latest_values,
)
from trackflow.plans import JobResult, finish_job
from trackflow.plans.alerting import ACCURACY_ALERT_SCHEMA, REPLICA_SERIES_KEYS
from trackflow.sources.keyed_table import KeyedTable
from trackflow.sources.tables import get_table_path
from trackflow.sources.workspace import get_unique_run_dir
from trackflow.streaming.history import History
from trackflow.streaming.revisions import IncrementalTable
from trackflow.streaming.runner import CATCH_UP, StreamJob, StreamOptions, in_batches

SERIES_KEY_COLUMNS = ["model_name", "metric"]

METRIC_WINDOWS_SCHEMA = "model_name string, metric string, window_start timestamp, points bigint, mean_value double, delta double"
GAUGES_SCHEMA = (
    "model_name string, metric string, replica_name string, ts timestamp, value double"
)


def run_window_stream(
    spark: SparkSession,
    points_path: str,
    output_folder: str,
    window_seconds: int = ALIGNMENT_SECONDS,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Maintain a table of windowed aggregates per model and metric."""
    table = KeyedTable(
        spark,
        f"{output_folder}/windows",
        METRIC_WINDOWS_SCHEMA,
        [*SERIES_KEY_COLUMNS, "window_start"],
    )
    history = History(f"{output_folder}/points.parquet")

    def process_batch(points: DataFrame, batch_id: int) -> None:
        table.upsert(
            aligned_windows(
                history.complete(points, batch_id, SERIES_KEY_COLUMNS, window_seconds),
                window_seconds,
            ),
            batch_id,
        )

    job = StreamJob(spark, output_folder, options)
    job.run(
        windows=in_batches(
            finite_points(job.follow(points_path, "metric_points")), process_batch
        )
    )
    return finish_job("window stream", table.read())


def run_gauge_stream(
    spark: SparkSession,
    points_path: str,
    output_folder: str,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Maintain a table with the latest value of each gauge."""
    table = KeyedTable(spark, f"{output_folder}/gauges", GAUGES_SCHEMA, GAUGE)
    job = StreamJob(spark, output_folder, options)
    points = job.follow(points_path, "metric_points")
    job.run(gauges=in_batches(latest_values(points), table.upsert))
    return finish_job("gauge stream", table.read())


def _run_breach_stream(
    job: StreamJob,
    points_path: str,
    series_keys: Sequence[str],
    thresholds: Sequence[AlertThreshold],
    duration: int,
) -> DataFrame:
    """Maintain and return a table of threshold breaches lasting at least ``duration`` seconds, per series."""
    schema = ", ".join(
        [*(f"{name} string" for name in series_keys), SUSTAINED_BREACH_SCHEMA]
    )
    breaches = IncrementalTable(
        results=KeyedTable(
            job.spark, f"{job.folder}/alerts", schema, [*series_keys, "started_at"]
        ),
        history=History(f"{job.folder}/readings.parquet"),
        series=series_keys,
        compute=lambda df: alerts.detect_sustained_breaches(
            readings(df, series_keys), series_keys, thresholds, duration
        ),
        begins="started_at",
        ends=col("ended_at"),
        # A breach still too short to be stored started at most this long before the reading that extends it.
        reach=duration + MAX_GAP_SECONDS,
    )
    points = alerts.filter_monitored_points(
        job.follow(points_path, "metric_points"), thresholds
    ).select(*series_keys, "ts", "value")
    job.run(
        alerts=in_batches(
            points,
            lambda df, batch_id: breaches.absorb(readings(df, series_keys), batch_id),
        )
    )
    return breaches.results.read()


def run_drift_alert_stream(
    spark: SparkSession,
    points_path: str,
    output_folder: str,
    duration_seconds: int = SUSTAINED_SECONDS,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Maintain a table of alerts for data, prediction or schema drift sustained for the given duration."""
    job = StreamJob(spark, output_folder, options)
    alerts_df = _run_breach_stream(
        job, points_path, SERIES_KEY_COLUMNS, alerts.DRIFT_THRESHOLDS, duration_seconds
    )
    return finish_job("drift alert stream", alerts_df)


def run_resource_alert_stream(
    spark: SparkSession,
    points_path: str,
    output_folder: str,
    metrics: Sequence[str] = alerts.RESOURCE_METRICS,
    threshold: float = alerts.RESOURCE_THRESHOLD,
    duration_seconds: int = SUSTAINED_SECONDS,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Maintain a table of alerts for replica metrics that exceed the threshold for the given duration."""
    job = StreamJob(spark, output_folder, options)
    thresholds = [AlertThreshold(metric, threshold) for metric in metrics]
    alerts_df = _run_breach_stream(
        job, points_path, REPLICA_SERIES_KEYS, thresholds, duration_seconds
    )
    return finish_job("resource alert stream", alerts_df)


def run_accuracy_alert_stream(
    spark: SparkSession,
    points_path: str,
    output_folder: str,
    min_accuracy: float = alerts.MIN_ACCURACY,
    drop_threshold: float = alerts.ACCURACY_DROP_THRESHOLD,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Maintain a table of alerts for sustained low model accuracy or a day-over-day drop beyond the threshold."""
    breaches = IncrementalTable(
        results=KeyedTable(
            spark,
            f"{output_folder}/alerts",
            ACCURACY_ALERT_SCHEMA,
            ["model_name", "alert", "started_at"],
        ),
        history=History(f"{output_folder}/points.parquet"),
        series=["model_name"],
        compute=lambda points: alerts.detect_accuracy_breaches(
            points, min_accuracy, drop_threshold
        ),
        begins="started_at",
        ends=when(col("alert") == "below_floor", col("ended_at")),
        # Each point affects the mean for its entire day, which is compared with the previous day's mean.
        window=DAY,
        context=DAY,
    )
    job = StreamJob(spark, output_folder, options)
    points = finite_points(
        job.follow(points_path, "metric_points").filter(col("metric") == "accuracy")
    )
    job.run(
        alerts=in_batches(
            points, lambda df, batch_id: breaches.absorb(df.distinct(), batch_id)
        )
    )
    return finish_job("accuracy alert stream", breaches.results.read())


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and delta of gauge readings per model, metric and five-minute window."""
    return run_window_stream(
        spark,
        get_table_path(data_dir, "metric_points"),
        get_unique_run_dir(spark, "windows"),
    ).table


def stream_latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each gauge."""
    return run_gauge_stream(
        spark,
        get_table_path(data_dir, "metric_points"),
        get_unique_run_dir(spark, "gauges"),
    ).table


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's alerts for data, prediction or schema drift sustained for five minutes."""
    return run_drift_alert_stream(
        spark,
        get_table_path(data_dir, "metric_points"),
        get_unique_run_dir(spark, "drift-alerts"),
    ).table


def stream_resource_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metric points and return alerts for replica CPU, memory or GPU usage above 80% for five minutes."""
    output_folder = get_unique_run_dir(spark, "resource-alerts")
    return run_resource_alert_stream(
        spark, get_table_path(data_dir, "metric_points"), output_folder
    ).table


def stream_accuracy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metric points and return alerts for sustained low model accuracy or a day-over-day drop."""
    output_folder = get_unique_run_dir(spark, "accuracy-alerts")
    return run_accuracy_alert_stream(
        spark, get_table_path(data_dir, "metric_points"), output_folder
    ).table

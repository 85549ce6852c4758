"""Alerts, retraining decisions and run timings from the metric and event tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, current_timestamp, isnotnull, lit

from trackflow.config import Config
from trackflow.functions.time import DAY
from trackflow.operators import alerts
from trackflow.operators.gauges import aligned_windows, distinct_points
from trackflow.operators.runs import durations
from trackflow.plans import JobResult, finish_job
from trackflow.sources.datasets import read_dataset
from trackflow.sources.keyed_table import KeyedTable
from trackflow.sources.metric_table import append_points
from trackflow.sources.schemas import TABLE_SCHEMAS
from trackflow.sources.tables import load_table, get_table_path
from trackflow.sources.workspace import (
    materialize,
    materialize_with_aggregates,
    get_unique_run_dir,
)

REPLICA_SERIES_KEYS = ("model_name", "replica_name", "metric")

ACCURACY_ALERT_SCHEMA = "model_name string, alert string, started_at timestamp, ended_at timestamp, value double"
RESOURCE_ALERT_SCHEMA = f"model_name string, replica_name string, metric string, {alerts.SUSTAINED_BREACH_SCHEMA}"
RETRAINING_REQUEST_SCHEMA = (
    "model_name string, utc_day date, reasons array<string>, requested_at timestamp"
)


def _read_metric_points(spark: SparkSession, path: str) -> DataFrame:
    return read_dataset(spark, path, TABLE_SCHEMAS["metric_points"])


def run_accuracy_alerts(
    spark: SparkSession,
    points_path: str,
    table_dir: str,
    min_accuracy: float = alerts.MIN_ACCURACY,
    drop_threshold: float = alerts.ACCURACY_DROP_THRESHOLD,
) -> JobResult:
    """Write an alert for each period below ``min_accuracy`` and each day-over-day drop above ``drop_threshold``."""
    table = KeyedTable(
        spark, table_dir, ACCURACY_ALERT_SCHEMA, ["model_name", "alert", "started_at"]
    )
    table.replace(
        alerts.detect_accuracy_breaches(
            _read_metric_points(spark, points_path), min_accuracy, drop_threshold
        )
    )
    return finish_job("accuracy alerts", table.read())


def run_resource_alerts(
    spark: SparkSession,
    points_path: str,
    table_dir: str,
    metrics: Sequence[str] = alerts.RESOURCE_METRICS,
    threshold: float = alerts.RESOURCE_THRESHOLD,
    duration_seconds: int = alerts.SUSTAINED_SECONDS,
) -> JobResult:
    """Write an alert for each period in which a replica's metric stayed above ``threshold`` for the given duration."""
    thresholds = [alerts.AlertThreshold(metric, threshold) for metric in metrics]
    readings = alerts.readings(
        alerts.filter_monitored_points(
            _read_metric_points(spark, points_path), thresholds
        ),
        REPLICA_SERIES_KEYS,
    )
    table = KeyedTable(
        spark, table_dir, RESOURCE_ALERT_SCHEMA, [*REPLICA_SERIES_KEYS, "started_at"]
    )
    table.replace(
        alerts.detect_sustained_breaches(
            readings, REPLICA_SERIES_KEYS, thresholds, duration_seconds
        )
    )
    return finish_job("resource alerts", table.read())


def run_retraining_decision(
    spark: SparkSession,
    points_path: str,
    requests_dir: str,
    config_path: str | None = None,
) -> JobResult:
    """Decide per model and day whether to retrain, and idempotently insert a request for each positive decision."""
    thresholds = Config.load(spark, config_path).retraining.limits
    decisions, counts = materialize_with_aggregates(
        alerts.evaluate_retraining_triggers(
            _read_metric_points(spark, points_path), thresholds
        ),
        positive=count_if("retrain"),
    )
    requests = KeyedTable(
        spark, requests_dir, RETRAINING_REQUEST_SCHEMA, ["model_name", "utc_day"]
    )
    requests.insert_new(
        decisions.filter("retrain").withColumn("requested_at", current_timestamp())
    )
    return finish_job("retraining decision", decisions, **counts)


def run_step_timing(
    spark: SparkSession, events_path: str, metrics_path: str
) -> JobResult:
    """Compute step and run durations for all training runs and append them to a metric table."""
    steps = materialize(
        durations(read_dataset(spark, events_path, TABLE_SCHEMAS["run_events"]))
    )
    run_points = steps.groupBy("model_name", "run_id").agg(
        F.max("ended_at").alias("ts"), F.max("run_seconds").alias("value")
    )
    step_points = steps.selectExpr(
        "model_name", "run_id", "step", "ended_at AS ts", "step_seconds AS value"
    )
    points = step_points.withColumn("metric", lit("step_duration_seconds")).unionByName(
        run_points.withColumn("metric", lit("run_duration_seconds")),
        allowMissingColumns=True,
    )
    append_points(
        points.filter(isnotnull("value")), metrics_path, labels=["run_id", "step"]
    )
    return finish_job("step timing", steps)


def accuracy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's alerts for accuracy below the minimum and for day-over-day accuracy drops."""
    return run_accuracy_alerts(
        spark,
        get_table_path(data_dir, "metric_points"),
        get_unique_run_dir(spark, "alerts"),
    ).table


def resource_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for replicas whose CPU, memory or GPU utilization stayed above 80% for five minutes."""
    return run_resource_alerts(
        spark,
        get_table_path(data_dir, "metric_points"),
        get_unique_run_dir(spark, "alerts"),
    ).table


def decide_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide per model and day whether an accuracy drop, data drift or prediction drift triggers retraining."""
    return run_retraining_decision(
        spark,
        get_table_path(data_dir, "metric_points"),
        get_unique_run_dir(spark, "retraining"),
    ).table


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each training run and each of its steps."""
    metrics_path = f"{get_unique_run_dir(spark, 'timing')}/metric_points.parquet"
    return run_step_timing(
        spark, get_table_path(data_dir, "run_events"), metrics_path
    ).table


def daily_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and the change from first to last reading per model, metric and UTC day."""
    return aligned_windows(
        distinct_points(load_table(spark, data_dir, "metric_points")), DAY
    )

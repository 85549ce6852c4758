"""Alerts for sustained threshold breaches, and daily retraining triggers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    size,
    struct,
    when,
)

from trackflow.functions.numeric import is_finite, round_for_comparison
from trackflow.functions.time import (
    HOUR,
    MINUTE,
    start_of_day,
    add_seconds,
    window_index,
    window_start,
    utc_day,
)
from trackflow.operators.gauges import ALIGNMENT_SECONDS, distinct_points
from trackflow.sources.workspace import materialize

SUSTAINED_SECONDS = 300
MAX_GAP_SECONDS = 300
MIN_ACCURACY = 0.85
ACCURACY_DROP_THRESHOLD = 0.05
LATENCY_THRESHOLD_MS = 1000
RESOURCE_THRESHOLD = 0.8
RESOURCE_METRICS = ("cpu_utilization", "memory_utilization", "gpu_utilization")

# Output columns of detect_sustained_breaches(), following the series keys.
SUSTAINED_BREACH_SCHEMA = "started_at timestamp, fired_at timestamp, ended_at timestamp, readings bigint, peak double"


@dataclass(frozen=True)
class AlertThreshold:
    """A metric threshold, breached above ``value`` (at or above it if ``inclusive``)."""

    metric: str
    value: float
    inclusive: bool = False

    def breached(self) -> Column:
        """Return a predicate that is true for readings that breach this threshold."""
        value = col("value")
        return (col("metric") == self.metric) & (
            value >= self.value if self.inclusive else value > self.value
        )


DRIFT_THRESHOLDS = (
    AlertThreshold("data_drift", 0.1),
    AlertThreshold("prediction_drift", 0.1),
    AlertThreshold("schema_drift", 1, inclusive=True),
)


def filter_monitored_points(
    points: DataFrame, thresholds: Sequence[AlertThreshold]
) -> DataFrame:
    """Keep points that have a finite value and a threshold for their metric."""
    return points.filter(
        col("metric").isin([threshold.metric for threshold in thresholds])
        & is_finite("value")
    )


def readings(points: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Deduplicate points by series and timestamp, keeping the maximum value."""
    return points.groupBy(*series_keys, "ts").agg(F.max("value").alias("value"))


def detect_sustained_breaches(
    series_readings: DataFrame,
    series_keys: Sequence[str],
    thresholds: Sequence[AlertThreshold],
    min_duration: int = SUSTAINED_SECONDS,
    max_gap: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Return one alert per run of breaching :func:`readings` that lasts at least ``min_duration`` seconds.

    A gap of more than ``max_gap`` seconds ends a run. To avoid sorting a whole series in one partition, runs are
    detected within time blocks, and only segments that touch a block boundary are merged afterwards. Each block
    looks ahead into the next to determine whether its last run continues and when that run fires.
    """
    lookahead = min_duration + max_gap + 1
    block_seconds = max(HOUR, 4 * lookahead)
    primary_block = window_index("ts", block_seconds)
    blocks = sequence(
        window_index(add_seconds("ts", -lookahead), block_seconds), primary_block
    )
    block_readings = series_readings.withColumn("block", explode(blocks)).withColumns(
        {
            "own": col("block") == primary_block,
            "breach": reduce(or_, (threshold.breached() for threshold in thresholds)),
        }
    )

    ts, is_primary = col("ts"), col("own")
    block_window = Window.partitionBy(*series_keys, "block").orderBy("ts")
    continues_run = lag("breach").over(block_window) & (
        ts <= add_seconds(lag(ts).over(block_window), max_gap)
    )
    segments = (
        block_readings.withColumns(
            {
                "follows": continues_run,
                "at_edge": F.row_number().over(block_window) == 1,
            }
        )
        .withColumn("started_at", _run_start_time("ts", block_window))
        .filter("breach")
        .groupBy(*series_keys, "block", "started_at")
        .agg(
            F.min(when(ts >= add_seconds("started_at", min_duration), ts)).alias(
                "fired_at"
            ),
            F.max(when(is_primary, ts)).alias("ended_at"),
            count_if(is_primary).alias("readings"),
            F.max(when(is_primary, col("value"))).alias("peak"),
            bool_or(~is_primary).alias("goes_on"),
            bool_or(col("at_edge") | ~is_primary).alias("at_edge"),
        )
        .filter(col("readings") > 0)
    )

    merge_window = Window.partitionBy(*series_keys, "inner_block").orderBy("started_at")
    runs = (
        segments.withColumn("inner_block", when(~col("at_edge"), col("block")))
        .withColumn("follows", lag("goes_on").over(merge_window))
        .withColumn("run_start", _run_start_time("started_at", merge_window))
        .groupBy(*series_keys, "inner_block", col("run_start").alias("started_at"))
        .agg(
            F.min("fired_at").alias("fired_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max("peak").alias("peak"),
        )
    )
    return runs.filter(isnotnull("fired_at")).drop("inner_block")


def _run_start_time(time_col: str, window: WindowSpec) -> Column:
    """Return the start time of each row's run. A new run starts wherever ``follows`` is false or null."""
    start_time = when(~coalesce("follows", lit(False)), col(time_col))
    return F.max(start_time).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def merge_adjacent_windows(
    windows: DataFrame,
    group_cols: Sequence[str],
    window_seconds: int,
    *aggregates: Column
) -> DataFrame:
    """Merge consecutive time windows into runs with ``started_at`` and ``ended_at``.

    Each group has at most one row per time window, regardless of the number of underlying points.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("window_start")
    )
    return (
        windows.withColumn(
            "run", window_index("window_start", window_seconds) - row_number
        )
        .groupBy(*group_cols, "run")
        .agg(
            F.min("window_start").alias("started_at"),
            add_seconds(F.max("window_start"), window_seconds).alias("ended_at"),
            *aggregates,
        )
        .drop("run")
    )


def latency_alerts(
    minute_stats: DataFrame, threshold_ms: float = LATENCY_THRESHOLD_MS
) -> DataFrame:
    """Return one alert per run of consecutive minutes whose mean latency exceeds the threshold."""
    slow_minutes = minute_stats.filter(col("mean_ms") > threshold_ms)
    aggregates = F.sum("requests").alias("requests"), F.max("mean_ms").alias(
        "peak_mean_ms"
    )
    return merge_adjacent_windows(slow_minutes, ["model_name"], MINUTE, *aggregates)


def _day_over_day_drop(value_col: str) -> Column:
    """Return the previous calendar day's value minus the current one. Expects one row per model and ``utc_day``."""
    day_window = Window.partitionBy("model_name").orderBy("utc_day")
    is_next_day = date_diff("utc_day", lag("utc_day").over(day_window)) == 1
    return when(
        is_next_day,
        round_for_comparison(lag(value_col).over(day_window) - col(value_col)),
    )


def detect_accuracy_breaches(
    points: DataFrame,
    min_accuracy: float = MIN_ACCURACY,
    drop_threshold: float = ACCURACY_DROP_THRESHOLD,
) -> DataFrame:
    """Find runs of five-minute windows averaging below ``min_accuracy``, and daily drops above ``drop_threshold``."""
    windows = materialize(
        distinct_points(points.filter(col("metric") == "accuracy"))
        .groupBy(
            "model_name", window_start("ts", ALIGNMENT_SECONDS).alias("window_start")
        )
        .agg(
            F.sum("value").alias("total"),
            count("*").alias("points"),
            round_for_comparison(avg("value")).alias("mean"),
        )
    )
    breaching_windows = windows.filter(col("mean") < min_accuracy)
    runs = merge_adjacent_windows(
        breaching_windows,
        ["model_name"],
        ALIGNMENT_SECONDS,
        F.min("mean").alias("value"),
    )
    daily_drops = (
        windows.groupBy("model_name", utc_day("window_start").alias("utc_day"))
        .agg(round_for_comparison(F.sum("total") / F.sum("points")).alias("mean"))
        .select(
            "model_name",
            lit("daily_drop").alias("alert"),
            start_of_day("utc_day").alias("started_at"),
            start_of_day(date_add("utc_day", 1)).alias("ended_at"),
            _day_over_day_drop("mean").alias("value"),
        )
    )
    return daily_drops.filter(col("value") > drop_threshold).unionByName(
        runs.withColumn("alert", lit("below_floor"))
    )


def evaluate_retraining_triggers(
    points: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return the latest accuracy and drift values per model and day, and which ``thresholds`` are exceeded.

    ``thresholds`` maps 'accuracy_drop', 'data_drift' or 'prediction_drift' to the value above which to retrain.
    """
    metrics = ["accuracy", "data_drift", "prediction_drift"]
    latest_values = (
        F.max(when(col("metric") == name, struct("ts", "value")))["value"].alias(name)
        for name in metrics
    )
    accuracy_drop = _day_over_day_drop("accuracy").alias("accuracy_drop")
    daily_metrics = (
        points.filter(col("metric").isin(metrics) & is_finite("value"))
        .groupBy("model_name", utc_day("ts").alias("utc_day"))
        .agg(*latest_values)
        .select(
            "model_name",
            "utc_day",
            "accuracy",
            accuracy_drop,
            "data_drift",
            "prediction_drift",
        )
    )
    reasons = array(
        *(when(col(name) > threshold, name) for name, threshold in thresholds.items())
    ).cast("array<string>")
    return daily_metrics.withColumn("reasons", array_compact(reasons)).withColumn(
        "retrain", size("reasons") > 0
    )

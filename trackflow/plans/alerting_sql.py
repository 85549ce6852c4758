"""DuckDB reference queries for :mod:`trackflow.plans.alerting`."""

from trackflow.plans.common_sql import (
    METRIC_POINTS_CTE,
    aligned_windows_sql,
    sustained_breaches_sql,
    to_utc_sql,
)

ACCURACY_ALERTS = f"""
WITH {METRIC_POINTS_CTE},
accuracy AS (SELECT * FROM points WHERE metric = 'accuracy'),
windows AS (
    SELECT model_name, time_bucket(INTERVAL 5 MINUTE, ts) AS start, round(avg(value), 9) AS mean
    FROM accuracy GROUP BY ALL),
low AS (
    SELECT *, epoch(start) / 300 - row_number() OVER (PARTITION BY model_name ORDER BY start) AS run
    FROM windows WHERE mean < 0.85),
days AS (SELECT model_name, ts::DATE AS utc_day, round(avg(value), 9) AS mean FROM accuracy GROUP BY ALL)
SELECT model_name, 'below_floor' AS alert, min(start) AS started_at, max(start) + INTERVAL 5 MINUTE AS ended_at,
       min(mean) AS value
FROM low GROUP BY model_name, run
UNION ALL
SELECT today.model_name, 'daily_drop', today.utc_day::TIMESTAMP, (today.utc_day + 1)::TIMESTAMP,
       round(yesterday.mean - today.mean, 9) AS fall
FROM days AS today JOIN days AS yesterday
  ON yesterday.model_name = today.model_name AND yesterday.utc_day = today.utc_day - 1
WHERE fall > 0.05"""

RESOURCE_ALERTS = sustained_breaches_sql(
    "model_name, replica_name, metric",
    "metric IN ('cpu_utilization', 'memory_utilization', 'gpu_utilization') AND value > 0.8",
)

DECIDE_RETRAINING = f"""
WITH {METRIC_POINTS_CTE},
days AS (
    SELECT model_name, ts::DATE AS utc_day, last(value ORDER BY ts, value) FILTER (metric = 'accuracy') AS accuracy,
           last(value ORDER BY ts, value) FILTER (metric = 'data_drift') AS data_drift,
           last(value ORDER BY ts, value) FILTER (metric = 'prediction_drift') AS prediction_drift
    FROM points WHERE metric IN ('accuracy', 'data_drift', 'prediction_drift') GROUP BY ALL),
yesterdays AS (SELECT model_name, utc_day + 1 AS utc_day, accuracy AS accuracy_before FROM days)
SELECT model_name, utc_day, accuracy, round(accuracy_before - accuracy, 9) AS accuracy_drop, data_drift,
       prediction_drift,
       list_where(['accuracy_drop', 'data_drift', 'prediction_drift'],
                  [accuracy_drop > 0.05 IS TRUE, data_drift > 0.1 IS TRUE, prediction_drift > 0.1 IS TRUE]) AS reasons,
       len(reasons) > 0 AS retrain
FROM days LEFT JOIN yesterdays USING (model_name, utc_day)"""

STEP_DURATIONS = f"""
WITH steps AS (
    SELECT model_name, run_id, step, count(DISTINCT event_id) FILTER (kind = 'start') AS attempts,
           min({to_utc_sql("ts")}) FILTER (kind = 'start') AS started_at, max({to_utc_sql("ts")}) FILTER (kind = 'end') AS ended_at
    FROM run_events WHERE kind IN ('start', 'end') AND run_id IS NOT NULL AND step IS NOT NULL GROUP BY ALL)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS step_seconds,
       (max(epoch_us(ended_at)) OVER run - min(epoch_us(started_at)) OVER run) / 1e6 AS run_seconds
FROM steps WINDOW run AS (PARTITION BY model_name, run_id)"""

DAILY_METRIC_CHANGES = aligned_windows_sql("1 day")

"""DuckDB SQL equivalents of the final results of :mod:`trackflow.streaming.metrics`."""

from trackflow.plans.alerting_sql import ACCURACY_ALERTS, RESOURCE_ALERTS
from trackflow.plans.common_sql import (
    METRIC_POINTS_CTE,
    aligned_windows_sql,
    sustained_breaches_sql,
)

STREAM_METRIC_WINDOWS = aligned_windows_sql("5 minutes")

STREAM_LATEST_GAUGES = f"""
WITH {METRIC_POINTS_CTE}
SELECT * FROM points
QUALIFY row_number() OVER (PARTITION BY model_name, metric, replica_name ORDER BY ts DESC, value DESC) = 1"""

STREAM_DRIFT_ALERTS = sustained_breaches_sql(
    "model_name, metric",
    "(metric IN ('data_drift', 'prediction_drift') AND value > 0.1 OR metric = 'schema_drift' AND value >= 1)",
)

STREAM_ACCURACY_ALERTS = ACCURACY_ALERTS

STREAM_RESOURCE_ALERTS = RESOURCE_ALERTS

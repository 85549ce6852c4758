"""Drift reports and missing-artifact checks for served models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    when,
)

from trackflow.functions.numeric import exceeds, null_to_zero
from trackflow.operators.requests import (
    MODEL_FEATURE_KEYS,
    SCHEMA_CHANGE_TYPES,
    RequestProfile,
    current_day,
)
from trackflow.sources.workspace import materialize

# Contribution of each anomalous feature to a model's data drift score.
ANOMALY_SEVERITY = 2


def _with_schema_flag(models_df: DataFrame, schemas_df: DataFrame) -> DataFrame:
    schema_flags_df = schemas_df.select(
        "model_name", lit(True).alias("has_schema")
    ).distinct()
    return models_df.join(schema_flags_df, "model_name", "left").fillna(
        False, ["has_schema"]
    )


def find_anomalous_features(
    profile: RequestProfile, schemas_df: DataFrame
) -> DataFrame:
    """Return one row per anomalous feature, with ``changed`` set if any of its anomalies is a schema change."""
    has_schema_change = bool_or(col("anomaly").isin(*SCHEMA_CHANGE_TYPES)).alias(
        "changed"
    )
    return (
        profile.anomalies(schemas_df)
        .groupBy(*MODEL_FEATURE_KEYS)
        .agg(has_schema_change)
    )


def build_drift_report(
    models_df: DataFrame,
    schemas_df: DataFrame,
    anomalies_df: DataFrame,
    threshold: float,
) -> DataFrame:
    """Add schema drift, both drift scores and ``retrain`` to per-model request totals and KS distances.

    Schema and data drift are null without a schema or valid requests. Prediction drift is 0 without a baseline.
    """
    anomaly_summary_df = anomalies_df.groupBy("model_name").agg(
        bool_or("changed").alias("changed"), count("*").alias("found")
    )
    was_checked = col("has_schema") & (col("valid_requests") > 0)
    scores = {
        "schema_drift": when(was_checked, coalesce("changed", lit(False))),
        "data_drift_score": when(
            was_checked, ANOMALY_SEVERITY * null_to_zero("found")
        ).cast("int"),
        "prediction_drift_score": when(col("baseline_values") > 0, col("ks")).otherwise(
            0.0
        ),
    }
    should_retrain = exceeds("data_drift_score", threshold) | exceeds(
        "prediction_drift_score", threshold
    )
    joined_df = _with_schema_flag(models_df, schemas_df).join(
        anomaly_summary_df, "model_name", "left"
    )
    return joined_df.withColumns(scores).withColumn("retrain", should_retrain)


def build_drift_metric_points(
    report_df: DataFrame, anomalies_df: DataFrame
) -> DataFrame:
    """Return a (model_name, metric, value, feature) row for each drift result and each check that could not run."""
    metrics = {
        "schema_drift": col("schema_drift"),
        "prediction_drift": col("ks"),
        "missing_schema": when(~col("has_schema"), 1),
        "missing_statistics": when(
            isnull("ks") | (null_to_zero("valid_requests") == 0), 1
        ),
    }
    columns = [value.cast("double").alias(name) for name, value in metrics.items()]
    model_metrics_df = report_df.unpivot(
        "model_name", columns, "metric", "value"
    ).dropna()
    severity_columns = lit("data_drift").alias("metric"), lit(ANOMALY_SEVERITY).alias(
        "value"
    )
    return model_metrics_df.unionByName(
        anomalies_df.select(*MODEL_FEATURE_KEYS, *severity_columns),
        allowMissingColumns=True,
    )


def find_missing_artifacts(
    releases_df: DataFrame,
    schemas_df: DataFrame,
    requests_df: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return each missing ``artifact`` and its metric, per released model and day with any traffic since ``cutoff``."""
    model_days_df = materialize(
        requests_df.select("model_name", current_day(cutoff).alias("day")).distinct()
    )
    # These arrays stay small: at most one element per calendar day.
    traffic_days = model_days_df.agg(collect_set("day")).scalar()
    activity_df = model_days_df.groupBy("model_name").agg(
        collect_set("day").alias("days"), bool_or(isnull("day")).alias("has_baseline")
    )
    presence_flags = [
        col("has_schema").alias("schema"),
        col("has_baseline").alias("baseline_statistics"),
        array_contains("days", col("utc_day")).alias("serving_statistics"),
    ]
    metric = when(col("artifact") == "schema", "missing_schema").otherwise(
        "missing_statistics"
    )
    return (
        _with_schema_flag(releases_df.select("model_name").distinct(), schemas_df)
        .join(activity_df, "model_name", "left")
        .withColumn("calendar", traffic_days)
        .withColumn("utc_day", explode("calendar"))
        .unpivot(["model_name", "utc_day"], presence_flags, "artifact", "present")
        .filter(~col("present").eqNullSafe(True))
        .select("model_name", "utc_day", "artifact", metric.alias("metric"))
    )

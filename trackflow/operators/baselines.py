"""Compact daily statistics of served requests for indefinite retention, and drift computed solely from them.

Each model and day has one row per feature and type, plus a summary row with a null feature. Row size is bounded:
ten histogram bins for a numeric feature, the most frequent values of a text feature, or the binned score distribution.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from trackflow.functions.json_text import NUMBER
from trackflow.functions.numeric import exceeds, is_finite, null_to_zero
from trackflow.functions.time import start_of_day
from trackflow.operators.distributions import (
    bin_counts,
    count_numeric_values,
    compute_histogram,
)
from trackflow.operators.drift import divergence
from trackflow.operators.lookup import Lookup
from trackflow.operators.ordering import add_running_sums, top_k_per_group
from trackflow.operators.requests import RequestProfile
from trackflow.sources.datasets import conform_to_schema

MODEL_DAY_KEYS = ["model_name", "utc_day"]
DAY_FEATURE_KEYS = [*MODEL_DAY_KEYS, "feature", "kind"]
DAILY_STATISTICS_SCHEMA = (
    "model_name string, utc_day date, feature string, kind string, n bigint, valid_requests bigint, low double,"
    " high double, bin_counts array<bigint>, text_shares map<string, double>, score_shares map<double, double>"
)

# Error bounds: any omitted text value has a share below 1/500, and the score CDF is off by less than 1/1000.
MAX_TEXT_VALUES = 500
SCORE_BINS = 1000


def _collect_share_map(key_col: str, share: Column) -> Column:
    return map_from_entries(sort_array(collect_list(struct(key_col, share))))


def compute_score_distribution(
    requests: DataFrame, num_bins: int = SCORE_BINS
) -> DataFrame:
    """Compute ``score_shares`` per model and day from deduplicated requests, merging adjacent low-frequency scores."""
    scores = requests.select(*MODEL_DAY_KEYS, explode("scores").alias("score")).filter(
        is_finite("score")
    )
    cumulative_counts = add_running_sums(
        count_numeric_values(scores, "score", MODEL_DAY_KEYS),
        MODEL_DAY_KEYS,
        ["number"],
        ["n"],
    )
    bin_index = expr(f"(n_so_far - n) * {num_bins} div n_total")
    binned = cumulative_counts.groupBy(*MODEL_DAY_KEYS, "n_total", bin_index).agg(
        F.max("number").alias("number"), F.sum("n").alias("n")
    )
    return binned.groupBy(*MODEL_DAY_KEYS).agg(
        _collect_share_map("number", col("n") / col("n_total")).alias("score_shares")
    )


def daily_statistics(
    profile: RequestProfile,
    score_distribution: DataFrame,
    max_text_values: int = MAX_TEXT_VALUES,
) -> DataFrame:
    """Build :data:`DAILY_STATISTICS_SCHEMA` rows from a model-day profile and its :func:`compute_score_distribution`."""
    value_counts = profile.values
    top_texts = top_k_per_group(
        value_counts.filter(isnotnull("text")),
        DAY_FEATURE_KEYS,
        [desc("n"), "text"],
        max_text_values,
    )
    feature_stats = (
        value_counts.groupBy(*DAY_FEATURE_KEYS)
        .agg(F.sum("n").alias("n"))
        .join(
            compute_histogram(
                value_counts.filter(isnotnull("number")), DAY_FEATURE_KEYS
            ),
            DAY_FEATURE_KEYS,
            "left",
        )
        .join(
            top_texts.groupBy(*DAY_FEATURE_KEYS).agg(
                _collect_share_map("text", col("n")).alias("texts")
            ),
            DAY_FEATURE_KEYS,
            "left",
        )
        .withColumn(
            "text_shares", transform_values("texts", lambda _, count: count / col("n"))
        )
    )
    daily_summaries = profile.totals.withColumnRenamed("requests", "n").join(
        score_distribution, MODEL_DAY_KEYS, "left"
    )
    return conform_to_schema(
        daily_summaries.unionByName(feature_stats, allowMissingColumns=True),
        DAILY_STATISTICS_SCHEMA,
    )


def get_baselines(current: DataFrame, history: DataFrame) -> DataFrame:
    """For each current day, return the statistics of the model's most recent earlier day (``baseline_day``).

    Every day in ``current`` must also be present in ``history``.
    """
    baseline_day = (
        lag("utc_day")
        .over(Window.partitionBy("model_name").orderBy("utc_day"))
        .alias("baseline_day")
    )
    day_pairs = (
        history.filter(isnull("feature"))
        .select(*MODEL_DAY_KEYS, baseline_day)
        .join(current, MODEL_DAY_KEYS, "left_semi")
    )
    return history.withColumnRenamed("utc_day", "baseline_day").join(
        day_pairs, ["model_name", "baseline_day"]
    )


def _share_differences(shares_col: str) -> Column:
    return map_zip_with(
        f"now.{shares_col}",
        f"before.{shares_col}",
        lambda _, current, baseline: null_to_zero(current) - null_to_zero(baseline),
    )


def _nest_statistics(
    statistics: DataFrame, keys: list[str], struct_name: str
) -> DataFrame:
    return statistics.select(
        *keys, struct(*statistics.drop(*keys).columns).alias(struct_name)
    )


def compute_feature_drift(
    profile: RequestProfile, current: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Compute ``drift_score`` per feature and type, flagging those present on only one day as ``one_sided``."""
    baseline_ranges = Lookup(
        baselines.filter(isnotnull("low")).select(*DAY_FEATURE_KEYS, "low", "high"),
        DAY_FEATURE_KEYS,
    )
    rebinned = bin_counts(
        profile.values.filter(isnotnull("number")), DAY_FEATURE_KEYS, baseline_ranges
    ).drop("low", "high")
    current_features, baseline_features = (
        _nest_statistics(
            statistics.filter(isnotnull("feature")), DAY_FEATURE_KEYS, name
        )
        for statistics, name in ((current, "now"), (baselines, "before"))
    )
    numeric_drift = when(
        isnotnull("bin_counts"), divergence("before.bin_counts", "bin_counts")
    )
    text_drift = array_max(
        transform(
            map_values(_share_differences("text_shares")), lambda diff: F.abs(diff)
        )
    )
    joined = current_features.join(baseline_features, DAY_FEATURE_KEYS, "full").join(
        rebinned, DAY_FEATURE_KEYS, "left"
    )
    return joined.select(
        *DAY_FEATURE_KEYS,
        when(col("kind") == NUMBER, numeric_drift)
        .otherwise(text_drift)
        .alias("drift_score"),
        (isnull("now") | isnull("before")).alias("one_sided"),
    )


def evaluate_daily_drift(
    current: DataFrame, baselines: DataFrame, feature_drift: DataFrame, threshold: float
) -> DataFrame:
    """Compute feature, prediction and schema drift for each current day, and flag days that need retraining."""

    def accumulate_cdf_diff(acc: Column, entry: Column) -> Column:
        cdf_diff = acc[0] + entry["value"]
        return array(cdf_diff, greatest(acc[1], F.abs(cdf_diff)))

    ks_statistic = aggregate(
        sort_array(map_entries(_share_differences("score_shares"))),
        lit([0.0, 0.0]),
        accumulate_cdf_diff,
    )[1]
    daily_feature_drift = feature_drift.groupBy(*MODEL_DAY_KEYS).agg(
        F.max("drift_score").alias("worst"), F.max("one_sided").alias("odd")
    )
    current_summaries, baseline_summaries = (
        _nest_statistics(statistics.filter(isnull("feature")), MODEL_DAY_KEYS, name)
        for statistics, name in ((current, "now"), (baselines, "before"))
    )
    both_valid = (col("now.valid_requests") > 0) & (col("before.valid_requests") > 0)
    joined = current_summaries.join(baseline_summaries, MODEL_DAY_KEYS, "left").join(
        daily_feature_drift, MODEL_DAY_KEYS, "left"
    )
    daily_drift = joined.select(
        *MODEL_DAY_KEYS,
        "before.baseline_day",
        col("now.n").alias("requests"),
        when(isnull("before"), 0.0).otherwise(col("worst")).alias("feature_drift"),
        when(isnull("before"), 0.0).otherwise(ks_statistic).alias("prediction_drift"),
        (both_valid & col("odd")).eqNullSafe(True).alias("schema_drift"),
    )
    return daily_drift.withColumn(
        "retrain",
        exceeds("feature_drift", threshold) | exceeds("prediction_drift", threshold),
    )


def build_daily_metric_points(
    daily_drift: DataFrame, feature_drift: DataFrame
) -> DataFrame:
    """Build (model_name, metric, value, ts, feature) points for each drift metric and each day without a baseline."""
    has_baseline = isnotnull("baseline_day")
    metric_values = {
        "prediction_drift": when(has_baseline, col("prediction_drift")),
        "schema_drift": when(has_baseline, col("schema_drift")),
        "missing_statistics": when(~has_baseline, 1),
    }
    metric_cols = [
        value.cast("double").alias(name) for name, value in metric_values.items()
    ]
    feature_points = feature_drift.selectExpr(
        *MODEL_DAY_KEYS, "'data_drift' AS metric", "drift_score AS value", "feature"
    )
    points = feature_points.unionByName(
        daily_drift.unpivot(MODEL_DAY_KEYS, metric_cols, "metric", "value"),
        allowMissingColumns=True,
    )
    return points.filter(isnotnull("value")).withColumn("ts", start_of_day("utc_day"))

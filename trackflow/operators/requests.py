"""Profiling of served requests and validation against their stored schemas.

A request is valid if it is a well-formed JSON object. Its features are its non-null top-level members, whose
names are not known in advance.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_keys,
    nullif,
    posexplode_outer,
    sort_array,
    stack,
    struct,
    try_element_at,
    when,
)

from trackflow.functions.json_text import (
    NUMBER,
    STRING,
    members,
    string_value,
    value_kind,
)
from trackflow.functions.numeric import finite_or_null, is_finite, null_to_zero, sum_if
from trackflow.functions.time import utc_day
from trackflow.operators.lookup import Lookup
from trackflow.operators.statistics import value_domains, value_statistics
from trackflow.operators.validation import schema_differences
from trackflow.sources.workspace import materialize

SCHEMA_VERSION = "1.0.0"
MODEL_FEATURE_KEYS = ["model_name", "feature"]
# The inferred type of a feature with mixed value types; it accepts any value.
MIXED = "MIXED"
# Anomaly types that indicate a schema change.
SCHEMA_CHANGE_TYPES = ("missing_feature", "new_feature", "wrong_type")
# Schema violations that can be detected in a single request.
VIOLATION_TYPES = ("new_feature", "wrong_type", "out_of_domain", "low_presence")
# The ``kind`` of values that come from a log column but are counted alongside the request features.
_MEASURED = "MEASURED"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def current_day(cutoff: datetime) -> Column:
    """Return the UTC day for requests at or after ``cutoff``, and null for earlier (baseline) requests."""
    return when(col("ts") >= lit(cutoff), utc_day("ts"))


def extract_served_scores(requests: DataFrame, span: Column) -> DataFrame:
    """Deduplicate requests and return their finite response scores as (model_name, span, number, n) with n = 1."""
    projected = requests.select(
        "request_id", "model_name", span.alias("span"), "response.similar_tracks.score"
    )
    return explode_finite_scores(deduplicate_requests(projected))


def explode_finite_scores(requests: DataFrame) -> DataFrame:
    """Like :func:`extract_served_scores`, for already deduplicated requests with a ``span`` and a ``score`` array."""
    scores = requests.select("model_name", "span", explode("score").alias("number"))
    return scores.filter(is_finite("number")).withColumn("n", lit(1))


def _explode_members(requests: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode requests into one row per JSON member, with a ``valid`` flag.

    A request with no members yields one row with a null ``at``.
    """
    parsed = requests.select(*keep_columns, members("request").alias("members"))
    is_valid = isnotnull("members").alias("valid")
    exploded = parsed.select(
        *keep_columns,
        is_valid,
        posexplode_outer("members").alias("at", "feature", "value"),
    )
    return exploded.withColumn("kind", value_kind(col("value")))


@dataclass(frozen=True)
class RequestProfile:
    """Typed value counts per feature and request group, used to derive schemas, statistics and anomalies."""

    counts: DataFrame
    by: Sequence[str]

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        by: Sequence[str] = ("model_name",),
        measures: Sequence[str] = (),
    ) -> "RequestProfile":
        """Parse deduplicated requests once and count the values of features and numeric ``measures`` per group."""
        kind = col("kind")
        value = col("value")
        is_first = null_to_zero("at") == 0
        number = when(kind == NUMBER, finite_or_null(value.try_cast("double")))
        stack_rows = [
            (
                col("feature"),
                kind,
                number,
                when(kind == STRING, value.try_cast("string")),
                is_first,
            )
        ]
        for name in measures:
            measure_value = when(is_first, finite_or_null(name))
            stack_rows.append(
                (
                    lit(name),
                    lit(_MEASURED),
                    measure_value,
                    lit(None).cast("string"),
                    lit(False),
                )
            )
        value_columns = "feature", "kind", "number", "text"
        stacked = stack(lit(len(stack_rows)), *chain.from_iterable(stack_rows)).alias(
            *value_columns, "begins"
        )
        counts = (
            _explode_members(requests, [*by, *measures])
            .select(*by, "valid", stacked)
            .filter(isnotnull("number") | ~kind.eqNullSafe(_MEASURED))
            .groupBy(*by, "valid", *value_columns)
            .agg(count("*").alias("n"), count_if("begins").alias("requests_begun"))
        )
        return cls(materialize(counts), list(by))

    @property
    def values(self) -> DataFrame:
        """The typed value counts of all features."""
        feature_counts = self.counts.filter(
            isnotnull("feature") & (col("kind") != _MEASURED)
        )
        return feature_counts.select(*self.by, "feature", "kind", "number", "text", "n")

    @property
    def totals(self) -> DataFrame:
        """The ``requests`` and ``valid_requests`` counts for each group."""
        return self.counts.groupBy(*self.by).agg(
            F.sum("requests_begun").alias("requests"),
            sum_if(col("valid"), "requests_begun").alias("valid_requests"),
        )

    def schemas(self) -> DataFrame:
        """Infer each feature's type, presence rate among valid requests and value domain."""
        keys = [*self.by, "feature"]
        type_counts = self.values.groupBy(*keys, "kind").agg(F.sum("n").alias("n"))
        features = type_counts.groupBy(*keys).agg(
            when(count("*") == 1, F.min("kind")).otherwise(MIXED).alias("feature_type"),
            F.sum("n").alias("held"),
        )
        feature_stats = features.join(
            value_domains(self.values, keys), keys, "left"
        ).join(self.totals, self.by)
        return feature_stats.select(
            *keys,
            "feature_type",
            (col("held") / col("valid_requests")).alias("presence"),
            (col("held") == col("valid_requests")).alias("required"),
            when(col("feature_type") == STRING, col("allowed_values")).alias(
                "allowed_values"
            ),
        )

    def statistics(self) -> DataFrame:
        """Compute statistics for each feature, named 'request.<member>', and each measure column."""
        prefix = when(col("kind") == _MEASURED, "").otherwise("request.")
        values = self.counts.filter(isnotnull("feature")).withColumn(
            "feature", concat(prefix, "feature")
        )
        stats = value_statistics(values, [*self.by, "feature"]).join(
            self.totals, self.by
        )
        return stats.withColumn("missing", col("requests") - col("present")).drop(
            "requests", "valid_requests"
        )

    def checked_models(self, schemas: DataFrame) -> DataFrame:
        """Return the ``valid_requests`` count of each model that has a schema and at least one valid request."""
        return (
            self.totals.filter(col("valid_requests") > 0)
            .drop("requests")
            .join(schemas, "model_name", "left_semi")
        )

    def anomalies(self, schemas: DataFrame) -> DataFrame:
        """Return schema anomalies as (model_name, feature, anomaly, requests) for the :meth:`checked_models`."""
        rules = schemas.select(
            *MODEL_FEATURE_KEYS, "feature_type", "required", "allowed_values"
        )
        observed = (
            Lookup(rules, MODEL_FEATURE_KEYS)
            .attach(self.values)
            .groupBy(*MODEL_FEATURE_KEYS)
            .agg(
                F.sum("n").alias("held"),
                sum_if(isnull("feature_type"), "n").alias("new_feature"),
                sum_if(_is_type_mismatch(col("feature_type"), col("kind")), "n").alias(
                    "wrong_type"
                ),
                sum_if(
                    _is_out_of_domain(col("allowed_values"), col("text")), "n"
                ).alias("out_of_domain"),
            )
        )
        features = observed.join(rules, MODEL_FEATURE_KEYS, "full").join(
            self.checked_models(schemas), "model_name"
        )
        missing_counts = {
            "missing_feature": when(isnull("held"), col("valid_requests")),
            "low_presence": when(col("required"), col("valid_requests") - col("held")),
        }
        anomaly_types = ["new_feature", "wrong_type", "out_of_domain", *missing_counts]
        counts = features.withColumns(missing_counts).unpivot(
            MODEL_FEATURE_KEYS, anomaly_types, "anomaly", "requests"
        )
        return counts.filter(col("requests") > 0)


def _is_type_mismatch(feature_type: Column, kind: Column) -> Column:
    return (feature_type != kind) & (feature_type != MIXED)


def _is_out_of_domain(allowed_values: Column, text: Column) -> Column:
    """Return true if ``text`` is not in a non-null ``allowed_values`` array, even one that contains nulls."""
    return array_position(allowed_values, text) == 0


def add_schema_violations(requests: DataFrame, schemas: DataFrame) -> DataFrame:
    """Validate each request against its model's schema.

    Adds ``valid``, ``has_schema`` and an array of offending features for each of the :data:`VIOLATION_TYPES`;
    ``absent_optional`` lists missing optional features. The arrays are null unless both flags are true.
    """
    rule = struct("feature", "feature_type", "allowed_values")
    model_rules = schemas.groupBy("model_name").agg(
        collect_list(rule).alias("rules"),
        collect_list(when(isnotnull("allowed_values"), rule)).alias("domain_rules"),
        collect_list(when(col("required"), col("feature"))).alias("required"),
        collect_list(when(~col("required"), col("feature"))).alias("optional"),
    )
    present_features = map_keys("members")

    def find_violations(
        rules_column: str, is_violated: Callable[[Column, Column], Column]
    ) -> Column:
        violated = F.filter(
            rules_column,
            lambda rule: is_violated(rule, try_element_at("members", rule["feature"])),
        )
        return when(isnotnull("members"), violated["feature"])

    checks = {
        "valid": isnotnull("members"),
        "has_schema": isnotnull("rules"),
        "new_feature": array_except(present_features, "rules.feature"),
        "wrong_type": find_violations(
            "rules",
            lambda rule, value: _is_type_mismatch(
                rule["feature_type"], value_kind(value)
            ),
        ),
        "out_of_domain": find_violations(
            "domain_rules",
            lambda rule, value: _is_out_of_domain(
                rule["allowed_values"], string_value(value)
            ),
        ),
        "low_presence": array_except("required", present_features),
        "absent_optional": array_except("optional", present_features),
    }
    parsed = (
        Lookup(model_rules, ["model_name"])
        .attach(requests)
        .withColumn("members", members("request"))
    )
    return parsed.select(
        *requests.columns, *(check.alias(name) for name, check in checks.items())
    )


def violates_schema() -> Column:
    """Return whether :func:`add_schema_violations` flagged a request; null if it could not be validated."""
    return array_size(concat(*VIOLATION_TYPES)) > 0


def summarize_anomalies(requests: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return each anomaly with the count and fraction of valid requests affected and its first timestamp."""
    # Emit a 'checked' marker for every validated request so the totals are computed in the same pass.
    checked_marker = when(col("valid") & col("has_schema"), array(lit(""))).alias(
        "checked"
    )
    check_results = (
        add_schema_violations(requests.select("model_name", "request", "ts"), schemas)
        .unpivot(
            ["model_name", "ts"],
            [*VIOLATION_TYPES, "absent_optional", checked_marker],
            "anomaly",
            "features",
        )
        .withColumn("feature", explode("features"))
    )
    counts = materialize(
        check_results.groupBy(*MODEL_FEATURE_KEYS, "anomaly").agg(
            count("*").alias("requests"), F.min("ts").alias("first_ts")
        )
    )
    anomaly, request_count, valid_count = map(
        col, ("anomaly", "requests", "valid_requests")
    )
    totals = counts.filter(anomaly == "checked").select(
        "model_name", request_count.alias("valid_requests")
    )
    is_always_missing = anomaly.isin("low_presence", "absent_optional") & (
        request_count == valid_count
    )
    return (
        counts.join(totals, "model_name")
        .withColumn(
            "anomaly", when(is_always_missing, "missing_feature").otherwise(anomaly)
        )
        .filter(~anomaly.isin("checked", "absent_optional"))
        .select(
            *MODEL_FEATURE_KEYS,
            anomaly,
            request_count,
            (request_count / valid_count).alias("request_share"),
            "first_ts",
        )
    )


def detect_schema_changes(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Return features whose set of types differs before and after ``cutoff``.

    Only models with valid requests in both periods are compared.
    """
    is_current = col("is_current")
    with_period = requests.withColumn("is_current", col("ts") >= lit(cutoff))
    exploded = _explode_members(with_period, ["model_name", "is_current"])
    observed = materialize(
        exploded.select(*MODEL_FEATURE_KEYS, "is_current", "valid", "kind").distinct()
    ).filter("valid")
    comparable_models = (
        observed.groupBy("model_name")
        .agg((F.min(is_current) < F.max(is_current)).alias("in_both"))
        .filter("in_both")
    )

    def collect_types(in_period: Column) -> Column:
        return nullif(
            array_join(sort_array(collect_set(when(in_period, col("kind")))), ","),
            lit(""),
        )

    features = observed.groupBy(*MODEL_FEATURE_KEYS).agg(
        collect_types(~is_current).alias("baseline_types"),
        collect_types(is_current).alias("current_types"),
    )
    changed = schema_differences(features, "baseline_types", "current_types").join(
        comparable_models, "model_name", "left_semi"
    )
    return changed.select(
        *MODEL_FEATURE_KEYS, "difference", "baseline_types", "current_types"
    )

"""DuckDB reference queries for :mod:`trackflow.plans.monitoring`."""

from trackflow.plans.common_sql import (
    REQUESTS_CTE,
    SCHEMA_VIOLATIONS_CTE,
    js_divergence_sql,
    bin_index_sql,
)

_TOTALS_CTE = "totals AS (SELECT model_name, count(*) AS all_requests, count(body) AS valid FROM requests GROUP BY ALL)"


def _anomalies_sql(period_filter: str) -> str:
    return f"""{REQUESTS_CTE}, {SCHEMA_VIOLATIONS_CTE},
checked_totals AS (SELECT model_name, count(*) AS valid FROM checked WHERE {period_filter} GROUP BY ALL),
found AS (
    SELECT model_name, feature, anomaly AS finding, count(*) AS requests, min(at_utc) AS first_ts
    FROM findings JOIN checked USING (request_id) WHERE {period_filter} GROUP BY ALL),
anomalies AS (
    SELECT model_name, feature,
           CASE WHEN finding IN ('low_presence', 'optional') AND requests = valid THEN 'missing_feature'
                ELSE finding END AS anomaly,
           requests, requests / valid AS request_share, first_ts
    FROM found JOIN checked_totals USING (model_name) WHERE anomaly <> 'optional')"""


def _ks_distances_sql(period_column: str) -> str:
    return f"""
spans AS (SELECT DISTINCT model_name, {period_column} AS span FROM scores WHERE is_current),
steps AS (
    SELECT model_name, span, count(*) FILTER (is_current) OVER so_far AS current_so_far,
           count(*) FILTER (NOT is_current) OVER so_far AS baseline_so_far,
           count(*) FILTER (is_current) OVER whole AS day_scores,
           count(*) FILTER (NOT is_current) OVER whole AS baseline_scores
    FROM scores JOIN spans USING (model_name) WHERE NOT is_current OR {period_column} = span
    WINDOW whole AS (PARTITION BY model_name, span), so_far AS (PARTITION BY model_name, span ORDER BY score)),
distances AS (
    SELECT model_name, span, baseline_scores, day_scores,
           max(abs(current_so_far / day_scores - baseline_so_far / nullif(baseline_scores, 0))) AS ks
    FROM steps GROUP BY ALL)"""


INFER_REQUEST_SCHEMAS = f"""
WITH {REQUESTS_CTE}, {_TOTALS_CTE}
SELECT model_name, feature, CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) ELSE 'MIXED' END AS feature_type,
       count(*) / valid AS presence, count(*) = valid AS required,
       CASE WHEN feature_type = 'STRING' AND count(DISTINCT text) <= 100
            THEN list_sort(list(DISTINCT text)) END AS allowed_values
FROM members JOIN totals USING (model_name) GROUP BY model_name, feature, valid"""

STORE_SERVING_STATISTICS = f"""
WITH {REQUESTS_CTE}, {_TOTALS_CTE},
cells AS (
    SELECT model_name, 'request.' || feature AS feature, number, text FROM members
    UNION ALL SELECT model_name, 'latency_ms', latency, NULL FROM requests WHERE latency IS NOT NULL),
repeated AS (SELECT *, count(text) OVER (PARTITION BY model_name, feature, text) AS repeats FROM cells)
SELECT model_name, feature, count(*) AS present, all_requests - count(*) AS missing, count(number) AS numbers,
       count(*) FILTER (number = 0) AS zeros, avg(number) AS mean_value, stddev_pop(number) AS std_value,
       min(number) AS min_value, quantile_cont(number, 0.5) AS median_value, max(number) AS max_value,
       count(DISTINCT text) AS distinct_strings, first(text ORDER BY repeats DESC, text) AS top_string,
       avg(length(text)) AS mean_length
FROM repeated JOIN totals USING (model_name) GROUP BY model_name, feature, all_requests"""

REQUEST_ANOMALIES = f"WITH {_anomalies_sql('true')} SELECT * FROM anomalies"

MONITOR_MODELS = f"""
WITH {_anomalies_sql("is_current")}, {_ks_distances_sql("is_current")},
data_drift AS (
    SELECT model_name,
           count(*) FILTER (anomaly IN ('missing_feature', 'new_feature', 'wrong_type')) > 0 AS schema_drift,
           (2 * count(DISTINCT feature))::INT AS data_drift_score
    FROM checked_totals LEFT JOIN anomalies USING (model_name) GROUP BY model_name),
scored AS (
    SELECT model_name, schema_drift, data_drift_score,
           CASE WHEN model_name IN (SELECT model_name FROM scores WHERE NOT is_current) THEN ks
                ELSE 0 END AS prediction_drift_score
    FROM (SELECT DISTINCT model_name FROM requests) LEFT JOIN data_drift USING (model_name)
    LEFT JOIN distances USING (model_name))
SELECT *, coalesce(data_drift_score > 0.1 OR round(prediction_drift_score, 9) > 0.1, false) AS retrain FROM scored"""

REQUEST_SCHEMA_CHANGES = f"""
WITH {REQUESTS_CTE},
compared AS (SELECT model_name FROM requests WHERE body IS NOT NULL GROUP BY ALL HAVING count(DISTINCT is_current) = 2),
types AS (
    SELECT model_name, feature, string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (NOT is_current) AS baseline_types,
           string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (is_current) AS current_types
    FROM members JOIN compared USING (model_name) GROUP BY ALL)
SELECT model_name, feature,
       CASE WHEN current_types IS NULL THEN 'missing' WHEN baseline_types IS NULL THEN 'new'
            ELSE 'type_changed' END AS difference,
       baseline_types, current_types
FROM types WHERE baseline_types IS DISTINCT FROM current_types"""

DAILY_DATA_DRIFT = f"""
WITH {REQUESTS_CTE},
ranges AS (
    SELECT model_name, feature, kind, min(number) AS low, max(number) AS high FROM members
    WHERE NOT is_current AND kind <> 'OTHER' GROUP BY ALL),
days AS (SELECT DISTINCT model_name, feature, kind, utc_day AS compared_day FROM members WHERE is_current),
counted AS (
    SELECT model_name, compared_day, feature, kind,
           coalesce(text, ({bin_index_sql("number", "low", "high")})::VARCHAR) AS bucket,
           count(*) FILTER (NOT is_current) AS a, count(*) FILTER (is_current) AS b
    FROM members JOIN ranges USING (model_name, feature, kind) JOIN days USING (model_name, feature, kind)
    WHERE NOT is_current OR utc_day = compared_day GROUP BY ALL),
shares AS (
    SELECT *, a / sum(a) OVER sample_of AS p, b / sum(b) OVER sample_of AS q FROM counted
    WINDOW sample_of AS (PARTITION BY model_name, compared_day, feature, kind))
SELECT model_name, compared_day AS utc_day, feature, kind AS feature_type, sum(a)::BIGINT AS baseline_values,
       sum(b)::BIGINT AS day_values,
       CASE WHEN kind = 'NUMBER' THEN {js_divergence_sql("p", "q")} ELSE max(abs(p - q)) END AS drift_score,
       round(drift_score, 9) > 0.1 AS drifted
FROM shares GROUP BY model_name, compared_day, feature, kind"""

DAILY_PREDICTION_DRIFT = f"""
WITH {REQUESTS_CTE}, {_ks_distances_sql("utc_day")}
SELECT model_name, span AS utc_day, baseline_scores, day_scores, ks, coalesce(round(ks, 9) > 0.1, false) AS drifted
FROM distances"""

_BUCKET_COUNTS = ", ".join(f"count(*) FILTER (bucket = {index})" for index in range(10))

PREDICTION_DRIFT_BUCKETS = f"""
WITH {REQUESTS_CTE},
ranges AS (SELECT model_name, is_current, min(score) AS low, max(score) AS high FROM scores GROUP BY ALL),
placed AS (
    SELECT *, CASE WHEN high > low THEN least(9, floor(round(10 * (score - low) / (high - low), 9)))
                   ELSE 0 END AS bucket
    FROM scores JOIN ranges USING (model_name, is_current)),
histograms AS (SELECT model_name, is_current, [{_BUCKET_COUNTS}] AS counts FROM placed GROUP BY model_name, is_current)
SELECT model_name, a.counts AS baseline_counts, b.counts AS current_counts,
       list_max(list_transform(a.counts || b.counts, lambda c: abs(
           len(list_filter(a.counts, lambda x: x <= c)) - len(list_filter(b.counts, lambda x: x <= c))))) / 10 AS ks,
       ks >= 0.2 AS drifted
FROM histograms AS a JOIN histograms AS b USING (model_name) WHERE NOT a.is_current AND b.is_current"""

MISSING_ARTIFACTS = f"""
WITH {REQUESTS_CTE},
needed AS (
    SELECT DISTINCT model_name, unnest((SELECT list(DISTINCT utc_day) FROM requests WHERE is_current)) AS utc_day
    FROM model_releases)
SELECT *, 'schema' AS artifact, 'missing_schema' AS metric FROM needed
WHERE model_name NOT IN (SELECT model_name FROM stored_schemas WHERE schema_version = '1.0.0')
UNION ALL SELECT *, 'baseline_statistics', 'missing_statistics' FROM needed
          WHERE model_name NOT IN (SELECT model_name FROM requests WHERE NOT is_current)
UNION ALL SELECT *, 'serving_statistics', 'missing_statistics'
          FROM needed ANTI JOIN requests USING (model_name, utc_day)"""

"""DuckDB reference query for daily drift, computed exactly from the current and baseline days' logs."""

from trackflow.plans.common_sql import REQUESTS_CTE, js_divergence_sql, bin_index_sql

MONITOR_AGAINST_STORED_BASELINE = f"""
WITH {REQUESTS_CTE},
days AS (
    SELECT model_name, utc_day, count(*) AS logged, count(body) AS valid,
           lag(utc_day) OVER in_order AS baseline_day, lag(count(body)) OVER in_order AS valid_before
    FROM requests GROUP BY model_name, utc_day WINDOW in_order AS (PARTITION BY model_name ORDER BY utc_day)),
sides AS (
    SELECT model_name, utc_day AS checked_day, unnest([baseline_day, utc_day]) AS utc_day, unnest([0, 1]) AS is_now
    FROM days WHERE baseline_day IS NOT NULL),
held AS (
    SELECT model_name, checked_day, is_now, feature, kind, number, text,
           min(number) FILTER (is_now = 0) OVER typed AS low, max(number) FILTER (is_now = 0) OVER typed AS high,
           min(is_now) OVER typed = max(is_now) OVER typed AS one_sided
    FROM members JOIN sides USING (model_name, utc_day)
    WINDOW typed AS (PARTITION BY model_name, checked_day, feature, kind)),
counted AS (
    SELECT model_name, checked_day, feature, kind, coalesce(text, ({bin_index_sql("number", "low", "high")})::VARCHAR),
           sum(1 - is_now) AS a, sum(is_now) AS b
    FROM held WHERE text IS NOT NULL OR number IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, a / sum(a) OVER typed AS p, b / sum(b) OVER typed AS q FROM counted
    WINDOW typed AS (PARTITION BY model_name, checked_day, feature, kind)
    QUALIFY sum(a) OVER typed > 0 AND sum(b) OVER typed > 0),
drifts AS (
    SELECT model_name, checked_day, if(kind = 'NUMBER', {js_divergence_sql("p", "q")}, max(abs(p - q))) AS score
    FROM shares GROUP BY model_name, checked_day, feature, kind),
served AS (SELECT model_name, utc_day, unnest(response.similar_tracks).score AS score FROM requests),
gaps AS (
    SELECT model_name, checked_day, abs(
        sum(is_now) OVER so_far / nullif(sum(is_now) OVER both_days, 0)
        - sum(1 - is_now) OVER so_far / nullif(sum(1 - is_now) OVER both_days, 0)) AS gap
    FROM served JOIN sides USING (model_name, utc_day) WHERE isfinite(score)
    WINDOW both_days AS (PARTITION BY model_name, checked_day), so_far AS (both_days ORDER BY score)),
findings AS (
    SELECT model_name, checked_day AS utc_day, max(score) AS score, max(gap) AS gap, bool_or(one_sided) AS one_sided
    FROM (FROM drifts UNION ALL BY NAME FROM gaps UNION ALL BY NAME FROM held) GROUP BY ALL)
SELECT model_name, utc_day, baseline_day, logged AS requests,
       if(baseline_day IS NULL, 0, score) AS feature_drift,
       if(baseline_day IS NULL, 0, gap) AS prediction_drift,
       coalesce(valid > 0 AND valid_before > 0 AND one_sided, false) AS schema_drift,
       coalesce(round(greatest(feature_drift, prediction_drift), 9) > 0.1, false) AS retrain
FROM days LEFT JOIN findings USING (model_name, utc_day)"""

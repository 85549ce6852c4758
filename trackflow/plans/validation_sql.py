"""DuckDB SQL equivalents of the queries in :mod:`trackflow.plans.validation`."""

from trackflow.plans.common_sql import js_divergence_sql, number, bin_index_sql

_FEATURE_VALUES_CTE = f"""
texts AS (
    SELECT 'train' AS data_type, feature, value FROM raw_tracks
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE track_id)))
    UNION ALL SELECT 'serving', feature, value FROM serving_tracks
              UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE serving_id)))),
cells AS (
    SELECT *, {number("value")} AS spelled, CASE WHEN feature = 'playcount' THEN spelled END AS x,
           CASE WHEN x IS NULL THEN value END AS text
    FROM texts),
inferred AS (
    SELECT data_type, feature,
           CASE WHEN count(value) = 0 THEN 'STRING'
                WHEN bool_and(regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')) THEN 'INT'
                WHEN count(spelled) = count(value) THEN 'FLOAT' ELSE 'STRING' END AS feature_type,
           count(value) / count(*) AS presence, count(value) = count(*) AS required,
           CASE WHEN feature_type = 'STRING' AND count(DISTINCT value) BETWEEN 1 AND 100
                THEN list_sort(list_distinct(list(value))) END AS allowed_values
    FROM cells GROUP BY data_type, feature)"""

INFER_CATALOGUE_SCHEMA = f"WITH {_FEATURE_VALUES_CTE} SELECT * FROM inferred"

VALIDATE_SERVING_DATA = f"""
WITH {_FEATURE_VALUES_CTE},
ranges AS (SELECT feature, min(x) AS low, max(x) AS high FROM cells WHERE data_type = 'train' GROUP BY ALL),
buckets AS (
    SELECT data_type, feature, CASE WHEN feature <> 'playcount' THEN value
                                    WHEN x IS NOT NULL THEN ({bin_index_sql("x", "low", "high")})::VARCHAR END AS bucket
    FROM cells JOIN ranges USING (feature)),
counted AS (
    SELECT feature, bucket, count(*) FILTER (data_type = 'train') AS a, count(*) FILTER (data_type = 'serving') AS b
    FROM buckets WHERE bucket IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT feature, a / sum(a) OVER per_feature AS p, b / sum(b) OVER per_feature AS q FROM counted
    WINDOW per_feature AS (PARTITION BY feature) QUALIFY sum(a) OVER per_feature > 0 AND sum(b) OVER per_feature > 0),
drift AS (
    SELECT feature, CASE WHEN feature = 'playcount' THEN {js_divergence_sql("p", "q")} ELSE max(abs(p - q)) END AS drift_score
    FROM shares GROUP BY feature),
nulls AS (
    SELECT feature, sum((value IS NULL)::INT) FILTER (data_type = 'train')::BIGINT AS train_nulls,
           sum((value IS NULL)::INT) FILTER (data_type = 'serving')::BIGINT AS serving_nulls,
           count(text) FILTER (data_type = 'serving' AND feature = 'playcount') AS not_numeric
    FROM cells GROUP BY feature)
SELECT feature, train_nulls, serving_nulls,
       CASE WHEN serving_nulls IS NULL THEN 'missing_column' WHEN train_nulls IS NULL THEN 'new_column'
            WHEN not_numeric > 0 THEN 'not_numeric' WHEN serving_nulls > 0 AND train_nulls = 0 THEN 'low_presence'
       END AS anomaly,
       drift_score, coalesce(round(drift_score, 9) > 0.1, false) AS drifted
FROM nulls LEFT JOIN drift USING (feature)"""

_BIN_COUNTS = ", ".join(f"count(x) FILTER (bin = {index})" for index in range(10))

CATALOGUE_STATISTICS = f"""
WITH {_FEATURE_VALUES_CTE},
ranges AS (SELECT data_type, feature, min(x) AS low, max(x) AS high FROM cells GROUP BY ALL),
placed AS (
    SELECT *, {bin_index_sql("x", "low", "high")} AS bin, count(text) OVER (PARTITION BY data_type, feature, text) AS repeats
    FROM cells JOIN ranges USING (data_type, feature))
SELECT data_type, feature, count(value) AS present, count(*) - count(value) AS missing, count(x) AS numbers,
       count(*) FILTER (x = 0) AS zeros, avg(x) AS mean_value, stddev_pop(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.5) AS median_value, max(x) AS max_value, count(DISTINCT text) AS distinct_strings,
       first(text ORDER BY repeats DESC, text) AS top_string, avg(length(text)) AS mean_length,
       CASE WHEN count(x) > 0 THEN [{_BIN_COUNTS}] END AS bin_counts
FROM placed GROUP BY data_type, feature"""

CATALOGUE_SCHEMA_CHANGES = f"""
WITH {_FEATURE_VALUES_CTE},
types AS (
    SELECT feature, max(feature_type) FILTER (data_type = 'train') AS baseline_type,
           max(feature_type) FILTER (data_type = 'serving') AS current_type
    FROM inferred GROUP BY ALL)
SELECT feature,
       CASE WHEN current_type IS NULL THEN 'missing' WHEN baseline_type IS NULL THEN 'new'
            ELSE 'type_changed' END AS difference,
       baseline_type, current_type
FROM types WHERE baseline_type IS DISTINCT FROM current_type"""

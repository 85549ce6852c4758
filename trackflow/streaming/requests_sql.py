"""DuckDB SQL equivalents of the final results of :mod:`trackflow.streaming.requests`."""

from trackflow.plans.common_sql import REQUESTS_CTE, SCHEMA_VIOLATIONS_CTE

STREAM_REQUEST_VALIDATION = f"""
WITH {REQUESTS_CTE}, {SCHEMA_VIOLATIONS_CTE}
SELECT model_name, date_trunc('hour', at_utc) AS hour_start, count(*) AS requests, count(*) - count(body) AS malformed,
       CASE WHEN model_name IN (SELECT model_name FROM rules)
            THEN count(*) FILTER (request_id IN (SELECT request_id FROM findings WHERE anomaly <> 'optional'))
       END AS violating,
       avg(latency) AS mean_latency_ms
FROM requests GROUP BY model_name, hour_start"""

STREAM_LATENCY_HISTOGRAM = f"""
WITH {REQUESTS_CTE},
hours AS (
    SELECT model_name, date_trunc('hour', at_utc) AS hour_start, count(*) AS requests, count(latency) AS observed,
           coalesce(sum(latency), 0) AS sum_ms, list(latency) AS latencies
    FROM requests GROUP BY ALL)
SELECT * EXCLUDE (latencies),
       list_transform([5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000],
                      lambda bound: len(list_filter(latencies, lambda latency: latency <= bound))) AS buckets
FROM hours"""

STREAM_LATENCY_ALERTS = f"""
WITH {REQUESTS_CTE},
minutes AS (
    SELECT model_name, date_trunc('minute', at_utc) AS start, count(latency) AS n, avg(latency) AS mean
    FROM requests GROUP BY ALL),
slow AS (
    SELECT *, epoch(start) / 60 - row_number() OVER (PARTITION BY model_name ORDER BY start) AS run
    FROM minutes WHERE mean > 1000)
SELECT model_name, min(start) AS started_at, max(start) + INTERVAL 1 MINUTE AS ended_at, sum(n)::BIGINT AS requests,
       max(mean) AS peak_mean_ms
FROM slow GROUP BY model_name, run"""

"""DuckDB SQL equivalents of the queries in :mod:`trackflow.plans.releases`."""

from trackflow.plans.common_sql import REQUESTS_CTE, to_utc_sql

DETECT_ROLLBACKS = f"""
WITH {REQUESTS_CTE},
periods AS (
    SELECT release_id, model_name, model_version, {to_utc_sql("released_at")} AS released_at,
           lead({to_utc_sql("released_at")}) OVER (PARTITION BY model_name ORDER BY released_at, release_id) AS ended_at,
           coalesce(list_sum(list_transform(traffic_split, lambda s: s.pct)), 0)::BIGINT AS declared_pct,
           coalesce(list_sum(list_transform(traffic_split, lambda s: CASE WHEN s.model_version = model_version
                                                                          THEN s.pct END)), 0)::BIGINT
               AS release_pct
    FROM model_releases WHERE traffic_split IS NOT NULL)
SELECT p.*, count(request_id) AS requests, count(*) FILTER (r.model_version = p.model_version) AS release_requests,
       declared_pct <> 100 AS split_broken, release_pct = 0 AS rolled_back
FROM periods AS p LEFT JOIN requests AS r
  ON r.model_name = p.model_name AND at_utc >= released_at AND at_utc < coalesce(ended_at, 'infinity')
GROUP BY ALL"""

TRAFFIC_SHARES = f"""
WITH {REQUESTS_CTE}
SELECT model_name, date_trunc('hour', at_utc) AS hour_start, model_version, count(*) AS requests,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY model_name, hour_start) AS traffic_pct,
       count(*) FILTER (response IS NULL OR response.error IS NOT NULL) AS errors, errors / count(*) AS error_rate
FROM requests GROUP BY model_name, hour_start, model_version"""

"""DuckDB SQL equivalent of the final result of :mod:`trackflow.streaming.triggers`."""

from trackflow.plans.common_sql import to_utc_sql

STREAM_TRIGGER_COOLDOWN = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY ts, event_id) AS nth
    FROM (SELECT DISTINCT event_id, model_name, {to_utc_sql("ts")} AS ts FROM run_events WHERE kind = 'trigger')),
walk AS (
    SELECT *, event_id AS last_id, ts AS last_ts FROM numbered WHERE nth = 1
    UNION ALL
    SELECT t.*, CASE WHEN t.ts >= last_ts + INTERVAL 300 SECOND THEN t.event_id ELSE last_id END,
           CASE WHEN t.ts >= last_ts + INTERVAL 300 SECOND THEN t.ts ELSE last_ts END
    FROM walk JOIN numbered AS t ON t.model_name = walk.model_name AND t.nth = walk.nth + 1)
SELECT event_id, model_name, ts, event_id = last_id AS accepted, nullif(last_id, event_id) AS blocked_by FROM walk"""

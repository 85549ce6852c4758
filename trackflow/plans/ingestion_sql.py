"""DuckDB reference queries for :mod:`trackflow.plans.ingestion`."""

from trackflow.plans.common_sql import json_object_sql, to_utc_sql

_ERROR_REASON_EXPR = f"""CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
                WHEN {json_object_sql("body")} IS NULL THEN 'bad_json' END"""

_CHART_CTE = f"""
fetches AS (
    SELECT *, {_ERROR_REASON_EXPR} AS problem,
           CASE WHEN problem IS NULL THEN ({json_object_sql("body")}) -> '$.tracks.track' END AS list
    FROM chart_pages),
usable_pages AS (SELECT *, list -> '$[*]' AS items FROM fetches WHERE json_type(list) = 'ARRAY'),
all_elements AS (
    SELECT fetch_id, page, fetched_at, page_position::INT AS page_position, item ->> '$.name' AS name,
           item ->> '$.artist.name' AS artist, item ->> '$.album.title' AS album, item ->> '$.playcount' AS playcount
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS page_position FROM usable_pages)),
elements AS (SELECT * FROM all_elements WHERE name IS NOT NULL AND artist IS NOT NULL)"""

DETAILS_CTE = f"""
responses AS (SELECT *, {_ERROR_REASON_EXPR} AS problem, {json_object_sql("body")} AS document FROM detail_responses),
latest_lists AS (
    SELECT name, artist, call_kind, list_filter(
               CASE call_kind WHEN 'tags' THEN document ->> '$.toptags.tag[*].name'
                              ELSE document ->> '$.similartracks.track[*].name' END,
               lambda item: item IS NOT NULL) AS names
    FROM responses WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY name, artist, call_kind ORDER BY fetched_at DESC, response_id DESC) = 1),
tag_lists AS (SELECT name, artist, names AS tags FROM latest_lists WHERE call_kind = 'tags'),
similar_lists AS (SELECT name, artist, names AS similar_tracks FROM latest_lists WHERE call_kind = 'similar')"""

INGEST_CATALOGUE = f"""
WITH {_CHART_CTE}, {DETAILS_CTE},
latest AS (SELECT first(fetch_id ORDER BY fetched_at DESC, fetch_id DESC) AS fetch_id FROM usable_pages GROUP BY page)
SELECT page, page_position, name, artist, album, playcount, coalesce(array_to_string(tags, ', '), '') AS tags,
       coalesce(array_to_string(similar_tracks, ', '), '') AS similar_tracks
FROM elements JOIN latest USING (fetch_id)
LEFT JOIN (SELECT * FROM tag_lists JOIN similar_lists USING (name, artist)) USING (name, artist)"""

REFRESH_CATALOGUE = f"""
WITH {_CHART_CTE},
stored AS (
    SELECT * FROM raw_tracks WHERE name IS NOT NULL AND artist IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, artist ORDER BY track_id DESC) = 1),
fresh AS (
    SELECT * FROM elements
    QUALIFY row_number() OVER (PARTITION BY name, artist
                               ORDER BY fetched_at DESC, fetch_id DESC, page_position DESC) = 1)
SELECT name, artist, track_id, coalesce(fresh.album, stored.album) AS album,
       coalesce(fresh.playcount, stored.playcount) AS playcount,
       CASE WHEN track_id IS NULL THEN 'inserted'
            WHEN coalesce(fresh.album, stored.album) IS DISTINCT FROM stored.album
              OR coalesce(fresh.playcount, stored.playcount) IS DISTINCT FROM stored.playcount THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored FULL JOIN fresh USING (name, artist)"""

FAILED_DETAIL_FETCHES = f"""
WITH {_CHART_CTE}, {DETAILS_CTE},
needed AS (SELECT DISTINCT name, artist, unnest(['tags', 'similar']) AS call_kind FROM elements)
SELECT name, artist, call_kind, count(response_id) AS attempts,
       coalesce(first(problem ORDER BY fetched_at DESC, response_id DESC), 'never_asked') AS reason,
       {to_utc_sql("max(fetched_at)")} AS last_fetched_at
FROM needed ANTI JOIN latest_lists USING (name, artist, call_kind) LEFT JOIN responses USING (name, artist, call_kind)
GROUP BY name, artist, call_kind"""

INGESTION_PROBLEMS = f"""
WITH {_CHART_CTE}, {DETAILS_CTE}
SELECT 'chart_pages' AS source, fetch_id AS source_id, NULL::INT AS page_position,
       coalesce(problem, 'no_track_list') AS problem
FROM fetches ANTI JOIN usable_pages USING (fetch_id)
UNION ALL SELECT 'chart_pages', fetch_id, page_position, CASE WHEN name IS NULL THEN 'no_name' ELSE 'no_artist' END
          FROM all_elements WHERE name IS NULL OR artist IS NULL
UNION ALL SELECT 'detail_responses', response_id, NULL, problem FROM responses WHERE problem IS NOT NULL"""

"""DuckDB SQL equivalent of the final result of :mod:`trackflow.streaming.details`."""

from trackflow.plans.ingestion_sql import DETAILS_CTE

STREAM_TRACK_DETAILS = f"""
WITH {DETAILS_CTE},
counted AS (SELECT name, artist, count(*) AS responses, count(problem) AS failures FROM responses GROUP BY ALL)
SELECT name, artist, tags, similar_tracks, responses, failures
FROM counted LEFT JOIN tag_lists USING (name, artist) LEFT JOIN similar_lists USING (name, artist)"""

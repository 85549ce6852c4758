"""DuckDB SQL equivalents of the queries in :mod:`trackflow.plans.text_features`."""

from trackflow.plans.common_sql import tokens

_VOCABULARY_CTE = f"""
cells AS (
    SELECT track_id, column_name, value FROM raw_tracks
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, artist, tags, similar_tracks))),
texts AS (
    SELECT column_name, track_id, value FROM cells WHERE column_name IN ('tags', 'similar_tracks')
    UNION ALL SELECT column_name, min(track_id), value FROM cells
              WHERE column_name IN ('name', 'artist') AND value IS NOT NULL GROUP BY ALL),
sizes AS (SELECT column_name, count(*) AS n FROM texts GROUP BY ALL),
kept AS (
    SELECT column_name, term, count(*) AS term_count, count(DISTINCT track_id) AS doc_count
    FROM (SELECT column_name, track_id, unnest({tokens("value")}) AS term FROM texts) GROUP BY column_name, term
    QUALIFY column_name = 'artist' OR row_number() OVER (PARTITION BY column_name ORDER BY term_count DESC, term)
            <= CASE column_name WHEN 'name' THEN 8000 WHEN 'tags' THEN 300 ELSE 500 END),
vocabulary AS (
    SELECT column_name, term, row_number() OVER (PARTITION BY column_name ORDER BY term) - 1 AS term_index,
           term_count, doc_count, ln((1 + n) / (1 + doc_count)) + 1 AS idf
    FROM kept JOIN sizes USING (column_name))"""

_TFIDF_WEIGHTS_QUERY = f"""
WITH {_VOCABULARY_CTE},
raw_weights AS (
    SELECT track_id, column_name, term, count(*) * any_value(idf) AS raw
    FROM (SELECT track_id, column_name, unnest({tokens("value")}) AS term FROM cells)
    JOIN vocabulary USING (column_name, term) GROUP BY ALL)
SELECT track_id, column_name, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY track_id, column_name)) AS weight
FROM raw_weights"""

TERM_VOCABULARIES = f"WITH {_VOCABULARY_CTE} SELECT * FROM vocabulary"

TFIDF_LIST_WEIGHTS = (
    f"{_TFIDF_WEIGHTS_QUERY} WHERE column_name IN ('tags', 'similar_tracks')"
)

TFIDF_NAME_ARTIST_WEIGHTS = (
    f"{_TFIDF_WEIGHTS_QUERY} WHERE column_name IN ('name', 'artist')"
)

VECTORIZE_SERVING_TRACKS = f"""
WITH {_VOCABULARY_CTE},
serving AS (SELECT serving_id, {tokens("tags")} AS words FROM serving_tracks),
raw_weights AS (
    SELECT serving_id, term_index::INT AS term_index, count(*) AS occurrences, count(*) * any_value(idf) AS raw
    FROM (SELECT serving_id, unnest(words) AS term FROM serving) JOIN vocabulary USING (term)
    WHERE column_name = 'tags' GROUP BY ALL),
vectors AS (
    SELECT serving_id, list(term_index ORDER BY term_index) AS indices, list(weight ORDER BY term_index) AS weights,
           sum(occurrences) AS known
    FROM (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY serving_id)) AS weight FROM raw_weights) GROUP BY ALL)
SELECT serving_id, coalesce(indices, []) AS term_indices, coalesce(weights, []) AS weights,
       (len(words) - coalesce(known, 0))::INT AS unknown_tokens
FROM serving LEFT JOIN vectors USING (serving_id)"""

"""DuckDB reference queries for :mod:`trackflow.plans.profiling`."""

from trackflow.plans.common_sql import (
    CORRELATIONS_QUERY,
    TRACKS_CTE,
    parse_tracks_sql,
    bin_index_sql,
    trimmed,
)

_COLUMN_VALUES_CTE = """
cells AS (
    SELECT column_name, value FROM raw_tracks
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, artist, album, playcount, tags, similar_tracks)))"""

_FEATURE_VALUES_CTE = f"""{TRACKS_CTE},
wide AS (
    SELECT track_id, plays AS playcount, log_plays AS log_playcount, len(tag_list)::DOUBLE AS num_tags,
           len(similar_list)::DOUBLE AS num_similar_tracks, (len(tag_list) > 50)::DOUBLE AS high_tag_count,
           log_plays * len(tag_list) AS log_playcount_x_num_tags,
           log_plays * len(similar_list) AS log_playcount_x_num_similar_tracks
    FROM tracks),
all_values AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE track_id)))),
described AS (
    SELECT * FROM all_values WHERE feature IN ('playcount', 'log_playcount', 'num_tags', 'num_similar_tracks'))"""

SUMMARIZE_TAGS_AND_TRACKS = f"""
WITH {TRACKS_CTE}
SELECT place, coalesce(t.entry, '') AS tag, t.tracks AS tag_count, coalesce(s.entry, '') AS similar_track,
       s.tracks AS similar_count
FROM (SELECT * FROM entry_ranking WHERE list_name = 'tags') AS t
FULL JOIN (SELECT * FROM entry_ranking WHERE list_name = 'similar_tracks') AS s USING (place)"""

PLAYCOUNT_OUTLIERS = f"""
WITH {TRACKS_CTE},
quartiles AS (SELECT *, quantile_cont(plays, 0.25) OVER () AS q1, quantile_cont(plays, 0.75) OVER () AS q3 FROM tracks)
SELECT track_id, name, artist, plays AS playcount, CASE WHEN plays < q1 THEN 'low' ELSE 'high' END AS side,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM quartiles WHERE plays NOT BETWEEN lower_fence AND upper_fence"""

COLUMN_PROFILE = f"""
WITH {_COLUMN_VALUES_CTE}
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       avg(length(value)) AS mean_length, max(length(value))::INT AS max_length
FROM cells GROUP BY column_name"""


def _quality_checks_sql(data_type: str, table: str, id_column: str) -> str:
    return f"""
SELECT '{data_type}' AS data_type, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({id_column}) FROM {table})) AS duplicate_rows,
       (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS complete_rows,
       count(playcount) - count(plays) AS not_numeric,
       count(*) FILTER (regexp_full_match(lower(trim(playcount, ' ')), '[+-]?(inf|infinity)')) AS infinite,
       count(*) FILTER (plays < 0) AS negative, count(*) FILTER (abs(plays) > 1e18) AS too_large,
       count(*) FILTER (tags <> '' AND len(tag_list) = 0) AS hollow_tags,
       count(*) FILTER (similar_tracks <> '' AND len(similar_list) = 0) AS hollow_similar_tracks
FROM {parse_tracks_sql(table)}"""


CATALOGUE_QUALITY_CHECKS = f"{_quality_checks_sql('train', 'raw_tracks', 'track_id')} UNION ALL {_quality_checks_sql('serving', 'serving_tracks', 'serving_id')}"

TOP_COLUMN_VALUES = f"""
WITH {_COLUMN_VALUES_CTE}
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS place, value,
       count(*) AS tracks
FROM cells WHERE value IS NOT NULL AND column_name <> 'playcount' GROUP BY column_name, value QUALIFY place <= 20"""

TOP_ARTISTS = f"""
WITH {TRACKS_CTE},
artists AS (
    SELECT artist, count(*) AS tracks, avg(plays) AS mean_playcount
    FROM tracks WHERE artist IS NOT NULL GROUP BY artist),
rankings AS (
    SELECT 'tracks' AS ranking, row_number() OVER (ORDER BY tracks DESC, artist)::INT AS place, *
    FROM artists QUALIFY place <= 10
    UNION ALL SELECT 'playcount', row_number() OVER (ORDER BY mean_playcount DESC, artist)::INT AS place, *
              FROM artists WHERE mean_playcount IS NOT NULL QUALIFY place <= 20)
SELECT *, (SELECT count(*) FROM artists WHERE tracks = 1) AS single_track_artists FROM rankings"""

TOP_TAG_PLAYCOUNTS = f"""
WITH {TRACKS_CTE}
SELECT entry AS tag, r.tracks AS listed_by, count(*) AS matched, avg(plays) AS mean_playcount
FROM entry_ranking AS r JOIN tracks AS t ON contains(t.tags, entry)
WHERE list_name = 'tags' AND place <= 20 GROUP BY ALL"""

ENTRY_CO_OCCURRENCE = f"""
WITH {TRACKS_CTE}
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, a.entry, b.entry)::INT AS place,
       a.entry AS entry_a, b.entry AS entry_b, count(*) AS tracks
FROM held AS a JOIN held AS b USING (track_id, list_name) WHERE a.entry < b.entry
GROUP BY list_name, a.entry, b.entry QUALIFY place <= 10"""

VOCABULARY_SIZES = f"""
WITH {_COLUMN_VALUES_CTE},
pieces AS (
    SELECT column_name, unnest(coalesce(string_split(value, ','), [NULL])) AS piece FROM cells
    WHERE column_name NOT IN ('album', 'playcount'))
SELECT column_name, count(piece) AS pieces, count(DISTINCT piece) AS distinct_pieces,
       count(DISTINCT nullif({trimmed("piece")}, '')) AS distinct_trimmed
FROM pieces GROUP BY column_name"""

DESCRIBE_NUMERIC_FEATURES = f"""
WITH {_FEATURE_VALUES_CTE}
SELECT feature, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM described GROUP BY feature"""

FEATURE_HISTOGRAMS = f"""
WITH {_FEATURE_VALUES_CTE},
ranges AS (SELECT feature, min(x) AS low, max(x) AS high FROM described GROUP BY feature HAVING count(x) > 0),
counted AS (
    SELECT feature, {bin_index_sql("x", "low", "high")} AS bin, count(x) AS tracks
    FROM described JOIN ranges USING (feature) GROUP BY ALL)
SELECT feature, bin, low + bin * (high - low) / 10 AS low_edge, low + (bin + 1) * (high - low) / 10 AS high_edge,
       coalesce(counted.tracks, 0) AS tracks
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN counted USING (feature, bin)"""

PLAYCOUNT_BOX_STATS = f"""
WITH {TRACKS_CTE},
flagged AS (
    SELECT 'has_tags' AS flag, (len(tag_list) > 0)::INT AS flag_value, plays FROM tracks
    UNION ALL SELECT 'has_similar_tracks', (len(similar_list) > 0)::INT, plays FROM tracks),
boxes AS (
    SELECT flag, flag_value, quantile_cont(plays, 0.25) AS q1, quantile_cont(plays, 0.5) AS q2,
           quantile_cont(plays, 0.75) AS q3
    FROM flagged GROUP BY ALL),
fenced AS (
    SELECT *, plays BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM flagged JOIN boxes USING (flag, flag_value) WHERE plays IS NOT NULL)
SELECT flag, flag_value, count(*) AS tracks, min(plays) FILTER (inside) AS low_whisker, q1, q2, q3,
       max(plays) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL"""

FEATURE_CORRELATIONS = f"WITH {_FEATURE_VALUES_CTE} {CORRELATIONS_QUERY}"

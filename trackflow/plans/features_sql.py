"""DuckDB reference queries for :mod:`trackflow.plans.features`."""

from trackflow.plans.cleaning_sql import CLEANED_CTE
from trackflow.plans.common_sql import (
    CORRELATIONS_QUERY,
    TRACKS_CTE,
    parse_tracks_sql,
    pieces,
)


def _count_category_sql(count_expr: str, low_max: int, medium_max: int) -> str:
    return f"""CASE WHEN {count_expr} = 0 THEN 'missing' WHEN {count_expr} <= {low_max} THEN 'low'
                    WHEN {count_expr} <= {medium_max} THEN 'medium' ELSE 'high' END"""


_PARSED_LISTS_CTE = f"""{CLEANED_CTE},
listed AS (
    SELECT *, string_split(tags, ', ') AS tag_list, string_split(similar_tracks, ', ') AS similar_list,
           {_count_category_sql("len(tag_list)", 10, 50)} AS tag_count_category,
           {_count_category_sql("len(similar_list)", 50, 100)} AS similar_tracks_category
    FROM cleaned)"""


def _training_statistics_sql(table: str, id_column: str) -> str:
    """Return CTEs that compute statistics on ``training`` and average them over each row's lists in ``table``."""
    return f"""
artists AS (SELECT artist, sum(log_plays) AS total, count(*) AS n, count(name) AS named FROM training GROUP BY artist),
tag_levels AS (
    SELECT tag, avg(log_plays) AS level, count(*) AS n
    FROM (SELECT unnest(tag_list) AS tag, log_plays FROM training) GROUP BY tag),
title_levels AS (SELECT name AS title, arg_max(log_plays, track_id) AS level FROM training GROUP BY name),
tag_means AS (
    SELECT {id_column}, avg(level) AS tag_mean
    FROM (SELECT {id_column}, unnest(tag_list) AS tag FROM {table}) JOIN tag_levels USING (tag) GROUP BY ALL),
title_means AS (
    SELECT {id_column}, avg(coalesce(level, 0)) AS title_mean
    FROM (SELECT {id_column}, unnest(similar_list) AS title FROM {table}) LEFT JOIN title_levels USING (title)
    GROUP BY ALL)"""


ENGINEER_FEATURES = f"""
WITH {_PARSED_LISTS_CTE},
training AS (SELECT *, ln(1 + playcount) AS log_plays FROM listed WHERE playcount >= 0),
{_training_statistics_sql("training", "track_id")},
top_tags AS (SELECT tag FROM tag_levels ORDER BY n DESC, tag LIMIT 10)
SELECT track_id, name, artist, tags, similar_tracks, log_plays AS log_playcount, len(tag_list)::INT AS num_tags,
       len(similar_list)::INT AS num_similar_tracks, tag_count_category, similar_tracks_category,
       total / n AS artist_avg_playcount, named AS artist_track_count,
       (total + (SELECT avg(log_plays) FROM training)) / (n + 1) AS artist_target_encoded,
       tag_mean AS avg_tag_popularity, title_mean AS avg_similar_tracks_playcount,
       len(tag_list) * title_mean AS num_tags_x_avg_similar,
       (SELECT avg(contains(tags, tag)::INT) FROM top_tags) AS tag_popularity_score
FROM training JOIN artists USING (artist) JOIN tag_means USING (track_id) JOIN title_means USING (track_id)
WHERE name IS NOT NULL"""

FEATURE_TABLE_CORRELATIONS = f"""
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (name, artist, tags, similar_tracks, tag_count_category, similar_tracks_category))::DOUBLE,
           artist_avg_playcount * avg_tag_popularity AS artist_avg_playcount_x_avg_tag_popularity,
           artist_avg_playcount * num_tags AS artist_avg_playcount_x_num_tags
    FROM ({ENGINEER_FEATURES})),
all_values AS (SELECT * FROM numbers UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE track_id))))
{CORRELATIONS_QUERY}"""

FEATURE_CATEGORY_COUNTS = f"""
WITH {_PARSED_LISTS_CTE}
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS place, value,
       count(*) AS tracks
FROM listed UNPIVOT (value FOR column_name IN (tag_count_category, similar_tracks_category))
GROUP BY column_name, value"""

BASIC_TRACK_FEATURES = f"""
WITH {TRACKS_CTE},
filled AS (SELECT *, coalesce(plays, quantile_cont(plays, 0.5) OVER ()) AS x FROM tracks),
positions AS (
    SELECT sorted, fifth, fifth * (len(sorted) - 1) // 5 + 1 AS below, fifth * (len(sorted) - 1) % 5 AS fifths_beyond
    FROM (SELECT list(x ORDER BY x) AS sorted, unnest(range(6)) AS fifth FROM filled)),
percentiles AS (
    SELECT fifth, sorted[below] + (sorted[below + sign(fifths_beyond)] - sorted[below]) * (fifths_beyond / 5) AS edge
    FROM positions),
edges AS (SELECT * FROM percentiles QUALIFY coalesce(edge - lag(edge) OVER (ORDER BY fifth) > 1e-8, true)),
inner_edges AS (SELECT edge FROM edges QUALIFY fifth > 0 AND fifth < max(fifth) OVER ())
SELECT track_id, x AS playcount, CASE WHEN x >= 0 THEN ln(1 + x) END AS log_playcount,
       CASE WHEN x IS NOT NULL THEN (SELECT count(*) FROM inner_edges WHERE edge <= x)::INT END AS binned_playcount,
       len(tag_list)::INT AS num_tags, len(similar_list)::INT AS num_similar_tracks,
       (num_tags > 50)::INT AS high_tag_count, (num_similar_tracks > 0)::INT AS has_similar_tracks,
       log_playcount * num_tags AS log_playcount_x_num_tags,
       log_playcount * num_similar_tracks AS log_playcount_x_num_similar_tracks
FROM filled"""

TOP_TAG_FLAGS = f"""
WITH {TRACKS_CTE},
flags AS (
    SELECT entry, CASE WHEN entry IN ('keepers', 'Keeper') THEN 'keepers_combined' ELSE entry END AS flag
    FROM entry_ranking WHERE list_name = 'tags' AND place <= 10 AND entry <> 'AutoListBot'
    UNION ALL SELECT NULL, 'keepers_combined')
SELECT track_id, list_sort(list_distinct(list(flag))) AS flags,
       count(DISTINCT flag) / (SELECT count(DISTINCT flag) FROM flags) AS tag_popularity_score
FROM tracks LEFT JOIN flags ON contains(tags, entry) GROUP BY track_id"""

TAG_POPULARITY = f"""
WITH {TRACKS_CTE}
SELECT tag, count(*) AS tracks, avg(log_plays) AS popularity,
       avg(log_plays) FILTER (tag = first_tag) AS first_tag_popularity
FROM (SELECT unnest(tag_list) AS tag, {pieces("tags")}[1] AS first_tag, log_plays FROM tracks WHERE plays >= 0)
GROUP BY tag"""

FEATURIZE_SERVING_TRACKS = f"""
WITH training AS (SELECT * FROM {parse_tracks_sql("raw_tracks")} WHERE plays >= 0),
serving AS {parse_tracks_sql("serving_tracks")},
{_training_statistics_sql("serving", "serving_id")}
SELECT serving_id,
       (coalesce(total, 0) + (SELECT avg(log_plays) FROM training)) / (coalesce(n, 0) + 1) AS artist_target_encoded,
       coalesce(tag_mean, 0) AS avg_tag_popularity, coalesce(title_mean, 0) AS avg_similar_tracks_playcount
FROM serving LEFT JOIN artists USING (artist) LEFT JOIN tag_means USING (serving_id)
LEFT JOIN title_means USING (serving_id)"""

SCALE_AND_ENCODE_FEATURES = f"""
WITH {TRACKS_CTE},
serving AS {parse_tracks_sql("serving_tracks")},
training_values AS (
    SELECT 0 AS feature_index, 'log_playcount' AS feature, coalesce(log_plays, avg(log_plays) OVER ()) AS x FROM tracks
    UNION ALL SELECT 1, 'num_tags', len(tag_list) FROM tracks),
moments AS (
    SELECT feature_index, feature, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS deviation
    FROM training_values GROUP BY ALL),
categories AS (SELECT list_sort(list(DISTINCT {_count_category_sql("len(tag_list)", 10, 50)})) AS seen FROM tracks),
serving_values AS (
    SELECT serving_id, unnest([0, 1]) AS feature_index, unnest([log_plays, len(tag_list)]) AS x FROM serving),
serving_categories AS (
    SELECT serving_id, {_count_category_sql("len(tag_list)", 10, 50)} AS own, unnest(seen) AS category,
           generate_subscripts(seen, 1) AS nth
    FROM (SELECT *, (SELECT seen FROM categories) AS seen FROM serving))
SELECT serving_id, feature_index, feature, coalesce((x - mean) / deviation, 0) AS value
FROM serving_values JOIN moments USING (feature_index)
UNION ALL SELECT serving_id, (nth + 1)::INT, 'tag_count_category_' || category, (own = category)::DOUBLE
          FROM serving_categories"""

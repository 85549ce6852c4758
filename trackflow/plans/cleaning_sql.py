"""DuckDB reference queries for :mod:`trackflow.plans.cleaning`."""

from trackflow.plans.common_sql import TRACKS_CTE

_ARTIST_RANKING_CTE = """
artist_ranking AS (
    SELECT artist, list_name,
           row_number() OVER (PARTITION BY artist, list_name ORDER BY count(*) DESC, entry)::INT AS place,
           entry, count(*) AS tracks
    FROM held WHERE artist IS NOT NULL GROUP BY artist, list_name, entry)"""


def _impute_list_sql(list_name: str, array_column: str) -> str:
    return f"""coalesce(
        nullif(array_to_string({array_column}, ', '), ''),
        (SELECT string_agg(entry, ', ' ORDER BY entry) FROM artist_ranking AS r
         WHERE r.artist = t.artist AND list_name = '{list_name}' AND place <= 3),
        (SELECT string_agg(entry, ', ' ORDER BY entry) FROM entry_ranking
         WHERE list_name = '{list_name}' AND place <= t.fallback_size),
        'Unknown')"""


CLEANED_CTE = f"""{TRACKS_CTE}, {_ARTIST_RANKING_CTE},
with_fallback AS (
    SELECT *, CASE WHEN artist IS NULL OR track_id = min(track_id) OVER (PARTITION BY artist) THEN 5
                   ELSE 3 END AS fallback_size
    FROM tracks),
filled AS (
    SELECT track_id, name, artist, coalesce(plays, (SELECT quantile_cont(plays, 0.5) FROM tracks)) AS playcount,
           {_impute_list_sql("tags", "tag_list")} AS tags, {_impute_list_sql("similar_tracks", "similar_list")} AS similar_tracks
    FROM with_fallback AS t),
cleaned AS (
    SELECT min(track_id) AS track_id, name, artist, playcount, tags, similar_tracks,
           (tags <> 'Unknown')::INT AS has_tags, (similar_tracks <> 'Unknown')::INT AS has_similar_tracks
    FROM filled GROUP BY ALL)"""

PREPROCESS_CATALOGUE = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

ARTIST_TOP_ENTRIES = f"WITH {TRACKS_CTE}, {_ARTIST_RANKING_CTE} SELECT * FROM artist_ranking WHERE place <= 3"

DONOR_DISTANCES_CTE = f"""{TRACKS_CTE},
shares AS (SELECT list_name, entry, tracks / (SELECT count(*) FROM tracks) AS p FROM entry_ranking),
weighed AS (
    SELECT track_id, list_name, entry, 1 / (p * (1 - p)) AS weight
    FROM held JOIN shares USING (list_name, entry) WHERE p < 1),
masses AS (
    SELECT track_id, plays, coalesce(sum(weight), 0) AS mass
    FROM tracks LEFT JOIN weighed USING (track_id) GROUP BY ALL),
in_common AS (
    SELECT a.track_id, b.track_id AS donor_id, sum(a.weight) AS overlap
    FROM weighed AS a JOIN weighed AS b USING (list_name, entry)
    WHERE a.track_id IN (SELECT track_id FROM tracks WHERE plays IS NULL) GROUP BY ALL),
distances AS (
    SELECT r.track_id, d.track_id AS donor_id, d.plays, abs(r.mass + d.mass - 2 * coalesce(overlap, 0)) AS distance
    FROM masses AS r LEFT JOIN masses AS d ON d.plays IS NOT NULL
    LEFT JOIN in_common ON in_common.track_id = r.track_id AND in_common.donor_id = d.track_id
    WHERE r.plays IS NULL)"""

KNN_IMPUTE_PLAYCOUNT = f"""
WITH {DONOR_DISTANCES_CTE},
nearest AS (
    SELECT * FROM distances
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY round(distance, 4), donor_id) <= 10)
SELECT track_id, coalesce(list(donor_id ORDER BY donor_id) FILTER (donor_id IS NOT NULL), []) AS donor_ids,
       avg(plays) AS playcount
FROM nearest GROUP BY track_id"""

MULTI_HOT_TAGS = f"""
WITH {TRACKS_CTE},
vocabulary AS (
    SELECT entry, row_number() OVER (ORDER BY entry) - 1 AS position FROM entry_ranking WHERE list_name = 'tags'),
encoded AS (
    SELECT track_id, list(position ORDER BY position) AS indices FROM held JOIN vocabulary USING (entry)
    WHERE list_name = 'tags' GROUP BY track_id)
SELECT track_id, coalesce(indices, []) AS tag_indices, (SELECT count(*) FROM vocabulary) AS width
FROM tracks LEFT JOIN encoded USING (track_id)"""

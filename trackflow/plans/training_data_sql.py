"""DuckDB SQL equivalents of the queries in :mod:`trackflow.plans.training_data`."""

from trackflow.plans.common_sql import TRACKS_CTE


def _standardize_sql(expr: str) -> str:
    mean, stddev = (
        f"{agg_func}({expr}) FILTER (subset = 'train') OVER ()"
        for agg_func in ("avg", "stddev_pop")
    )
    return f"coalesce(({expr} - {mean}) / CASE WHEN {stddev} > 1e-12 THEN {stddev} ELSE 1 END, 0)"


PREPARE_TRAINING_DATA = f"""
WITH {TRACKS_CTE},
assigned AS (
    SELECT *, CASE WHEN md5('42:' || track_id) < '33333333' THEN 'test'
                   WHEN md5('42:' || track_id) < '66666666' THEN 'validation' ELSE 'train' END AS subset
    FROM tracks)
SELECT track_id, name, subset, {_standardize_sql("log_plays")} AS scaled_log_playcount,
       {_standardize_sql("len(tag_list)")} AS scaled_num_tags, {_standardize_sql("len(similar_list)")} AS scaled_num_similar_tracks,
       similar_list AS labels
FROM assigned"""

BINARIZE_LABELS = """
SELECT track_id, label, dense_rank() OVER (ORDER BY label) - 1 AS label_index
FROM (SELECT DISTINCT track_id, unnest(string_split(similar_tracks, ',')) AS label FROM raw_tracks)"""

ITEM_POPULARITY = f"""
WITH {TRACKS_CTE}
SELECT entry AS item, tracks AS mentions, tracks / sum(tracks) OVER () AS popularity
FROM entry_ranking WHERE list_name = 'similar_tracks'"""

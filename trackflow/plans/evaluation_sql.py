"""DuckDB reference queries for :mod:`trackflow.plans.evaluation`."""

from trackflow.plans.common_sql import METRIC_POINTS_CTE, REQUESTS_CTE, TRACKS_CTE

_EVALUATION_CTE = """
cells AS (
    SELECT *, relevant::INT AS y, score > 0.5 AS predicted, least(greatest(score, 1e-7), 1 - 1e-7) AS clipped,
           -ln(CASE WHEN relevant THEN clipped ELSE 1 - clipped END) AS loss,
           row_number() OVER (PARTITION BY model_name, track_id ORDER BY score DESC, label)::INT AS place
    FROM (SELECT DISTINCT * FROM label_scores WHERE isfinite(score))),
ranked AS (
    SELECT *, sum(y) OVER (PARTITION BY model_name, track_id ORDER BY place) AS hits_so_far,
           sum(y) OVER (PARTITION BY model_name, track_id) AS truths,
           avg(1 / log2(place + 1)) OVER (PARTITION BY model_name, track_id, score) AS shared_discount
    FROM cells),
rankings AS (
    SELECT model_name, track_id, count(*) AS labels, sum(y)::BIGINT AS relevant_labels,
           coalesce(sum(hits_so_far / place) FILTER (relevant AND place <= 10), 0) / nullif(least(sum(y), 10), 0)
               AS average_precision,
           coalesce(sum(y * shared_discount) / sum(1 / log2(place + 1)) FILTER (place <= truths), 0) AS ndcg
    FROM ranked GROUP BY model_name, track_id),
confusion AS (
    SELECT model_name, label, count(*) FILTER (predicted AND relevant) AS tp,
           count(*) FILTER (predicted AND NOT relevant) AS fp, count(*) FILTER (NOT predicted AND relevant) AS fn,
           count(*) FILTER (NOT predicted AND NOT relevant) AS tn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS label_precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS label_recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS label_f1
    FROM cells GROUP BY model_name, label),
losses AS (
    SELECT model_name, avg(loss) AS test_loss, avg((predicted = relevant)::INT) AS test_accuracy
    FROM cells GROUP BY ALL)"""


def _weighted_metric_sql(metric: str) -> str:
    return f"coalesce(sum((tp + fn) * label_{metric}) / nullif(sum(tp + fn), 0), 0) AS test_{metric}"


EVALUATE_MODELS = f"""
WITH {_EVALUATION_CTE},
weighted AS (
    SELECT model_name, {_weighted_metric_sql("precision")}, {_weighted_metric_sql("recall")}, {_weighted_metric_sql("f1")} FROM confusion GROUP BY ALL),
quality AS (
    SELECT model_name, coalesce(avg(average_precision), 0) AS test_map, avg(ndcg) AS test_ndcg
    FROM rankings GROUP BY ALL),
popularity AS (
    SELECT model_name, label, (tp + fn) / sum(tp + fn) OVER (PARTITION BY model_name) AS p
    FROM confusion WHERE tp + fn > 0),
lists AS (SELECT * FROM cells LEFT JOIN popularity USING (model_name, label) WHERE place <= 10),
diversity AS (SELECT model_name, count(DISTINCT label) / count(*) AS test_diversity FROM lists GROUP BY ALL),
novelty AS (
    SELECT model_name, avg(bits) AS test_novelty
    FROM (SELECT model_name, track_id, avg(-log2(coalesce(p, 0.01))) AS bits FROM lists GROUP BY ALL) GROUP BY ALL)
SELECT * FROM losses JOIN weighted USING (model_name) JOIN quality USING (model_name)
JOIN diversity USING (model_name) JOIN novelty USING (model_name)"""

MERGE_MODEL_METRICS = f"""
WITH {_EVALUATION_CTE}, {METRIC_POINTS_CTE},
saved AS (
    SELECT model_name, metric, last(value ORDER BY ts, value) AS value
    FROM points WHERE replica_name IS NULL GROUP BY ALL),
fresh AS (SELECT * FROM losses UNPIVOT (value FOR metric IN (test_loss, test_accuracy)))
SELECT model_name, metric, coalesce(fresh.value, saved.value) AS value,
       CASE WHEN fresh.value IS NULL THEN 'saved' WHEN saved.value IS NULL THEN 'added' ELSE 'replaced' END AS origin
FROM saved FULL JOIN fresh USING (model_name, metric)"""

TOP_LABELS_PER_TRACK = f"""
WITH {_EVALUATION_CTE} SELECT model_name, track_id, place, label, score, relevant FROM cells WHERE place <= 5"""

TRACK_RANKING_QUALITY = f"WITH {_EVALUATION_CTE} SELECT * FROM rankings"

LABEL_CONFUSION = f"WITH {_EVALUATION_CTE} SELECT * FROM confusion"

PRECISION_RECALL_AT_5 = f"""
WITH {_EVALUATION_CTE},
judged AS (SELECT model_name, track_id, sum(y) FILTER (place <= 5) AS hits, sum(y) AS truths FROM cells GROUP BY ALL)
SELECT model_name, count(*) AS tracks, avg(hits / 5) AS precision_at_5, avg(hits / truths) AS recall_at_5,
       coalesce(2 * precision_at_5 * recall_at_5 / nullif(precision_at_5 + recall_at_5, 0), 0) AS f1_at_5
FROM judged WHERE truths > 0 GROUP BY model_name"""

SCORE_FIT = f"""
WITH {_EVALUATION_CTE},
cosines AS (
    SELECT model_name, track_id,
           coalesce(sum(y * score) / nullif(sqrt(sum(y)) * sqrt(sum(score * score)), 0), 0) AS cosine
    FROM cells GROUP BY ALL),
by_track AS (SELECT model_name, count(*) AS tracks, avg(cosine) AS mean_cosine FROM cosines GROUP BY ALL)
SELECT model_name, count(*) AS cells, tracks, mean_cosine, avg((score - y) ** 2) AS mse, avg(abs(score - y)) AS mae
FROM cells JOIN by_track USING (model_name) GROUP BY ALL"""

_SERVED_CTE = """
served AS (
    SELECT request_id, generate_subscripts(response.similar_tracks, 1) AS place,
           unnest(response.similar_tracks).name AS title
    FROM requests)"""

SERVED_QUALITY_BY_VERSION = f"""
WITH {TRACKS_CTE}, {REQUESTS_CTE}, {_SERVED_CTE},
asked AS (
    SELECT request_id, max(text) FILTER (feature = 'name') AS name, max(text) FILTER (feature = 'artist') AS artist
    FROM members GROUP BY ALL),
truths AS (SELECT name, artist, arg_max(similar_list, track_id) AS truth FROM tracks GROUP BY ALL),
judged AS (
    SELECT request_id, model_name, model_version, truth FROM requests JOIN asked USING (request_id)
    JOIN truths USING (name, artist) WHERE len(truth) > 0 AND len(response.similar_tracks) > 0),
hits AS (
    SELECT request_id, min(place) AS first_place, row_number() OVER (PARTITION BY request_id ORDER BY min(place)) AS nth
    FROM served JOIN judged USING (request_id) WHERE list_contains(truth, title) GROUP BY request_id, title),
per_request AS (
    SELECT request_id, model_name, model_version, count(*) FILTER (first_place <= 5) / 5 AS at_5,
           coalesce(sum(nth / first_place) FILTER (first_place <= 10), 0) / least(any_value(len(truth)), 10) AS at_10
    FROM judged LEFT JOIN hits USING (request_id) GROUP BY request_id, model_name, model_version)
SELECT model_name, model_version, count(*) AS judged, avg(at_5) AS precision_at_5, avg(at_10) AS map_at_10
FROM per_request GROUP BY ALL"""

SERVED_DIVERSITY_NOVELTY = f"""
WITH {TRACKS_CTE}, {REQUESTS_CTE}, {_SERVED_CTE},
popularity AS (
    SELECT entry AS title, tracks / sum(tracks) OVER () AS p FROM entry_ranking WHERE list_name = 'similar_tracks'),
places AS (
    SELECT model_name, utc_day, request_id, title, -log2(coalesce(p, 0.01)) AS bits
    FROM served JOIN requests USING (request_id) LEFT JOIN popularity USING (title) WHERE title IS NOT NULL),
novelties AS (
    SELECT model_name, utc_day, avg(bits) AS novelty
    FROM (SELECT model_name, utc_day, request_id, avg(bits) AS bits FROM places GROUP BY ALL) GROUP BY ALL)
SELECT model_name, utc_day, count(DISTINCT request_id) AS requests, count(*) AS places,
       count(DISTINCT title) / count(*) AS diversity, novelty
FROM places JOIN novelties USING (model_name, utc_day) GROUP BY ALL"""

"""DuckDB SQL equivalents of the queries in :mod:`trackflow.plans.recommendation`."""

_VALID_VECTORS_CTE = """
usable AS (
    SELECT track_id, embedding::DOUBLE[] AS vector FROM track_vectors
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32)"""

SIMILAR_TRACKS_FOR_ONE = f"""
WITH {_VALID_VECTORS_CTE},
asked AS (SELECT * FROM usable ORDER BY track_id LIMIT 1),
scored AS (SELECT track_id, list_inner_product(vector, (SELECT vector FROM asked)) AS similarity FROM usable)
SELECT row_number() OVER (ORDER BY similarity DESC, track_id)::INT AS place, (SELECT track_id FROM asked) AS query_id,
       track_id, name, artist, similarity
FROM scored LEFT JOIN raw_tracks USING (track_id) QUALIFY place <= 5"""

SIMILAR_TRACKS_ALL = f"""
WITH {_VALID_VECTORS_CTE},
scored AS (
    SELECT a.track_id, b.track_id AS neighbour_id, list_inner_product(a.vector, b.vector) AS similarity
    FROM usable AS a JOIN usable AS b ON a.track_id <> b.track_id)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, neighbour_id)::INT AS place,
       neighbour_id, similarity
FROM scored QUALIFY place <= 5"""

"""Shared DuckDB SQL fragments for the reference queries.

The queries implement each definition as directly as possible, without optimizing for scale, so that they stay
independent of the Spark implementation that the tests compare them with.
"""

# The characters with Unicode's White_Space property.
WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def pieces(text: str) -> str:
    """Return SQL that splits a string on commas into trimmed, non-empty entries, preserving order and duplicates."""
    split = f"string_split(coalesce({text}, ''), ',')"
    return f"list_filter(list_transform({split}, lambda piece: {trimmed('piece')}), lambda piece: piece <> '')"


def list_entries_sql(text: str) -> str:
    """Return SQL that parses a comma-separated string into a sorted, deduplicated array."""
    return f"list_sort(list_distinct({pieces(text)}))"


def number(text: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null if it is invalid or non-finite."""
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{decimal_pattern}') AND isfinite({value}) THEN {value} END"


def tokens(text: str) -> str:
    """Return SQL that tokenizes a string into lowercase words of at least two characters."""
    return (
        rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"
    )


def json_object_sql(text: str) -> str:
    """Return SQL that casts a string to JSON, yielding null unless it is a valid JSON object."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def to_utc_sql(ts: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({ts}))"


def bin_index_sql(value: str, low: str, high: str) -> str:
    """Return SQL that assigns a value to one of ten equal-width bins between ``low`` and ``high``."""
    raw_index = f"floor(10 * ({value} - {low}) / ({high} - {low}))"
    return f"CASE WHEN {high} > {low} THEN least(9, greatest(0, {raw_index}))::INT ELSE 0 END"


def js_divergence_sql(p: str, q: str) -> str:
    """Return a SQL aggregate for the base-2 Jensen-Shannon divergence between two probability columns."""
    kl_terms = (
        f"CASE WHEN {col} > 0 THEN {col} * log2(2 * {col} / ({p} + {q})) / 2 ELSE 0 END"
        for col in (p, q)
    )
    return f"sum({' + '.join(kl_terms)})"


def parse_tracks_sql(table: str) -> str:
    """Return a subquery that parses playcount into ``plays`` and ``log_plays``, and list columns into arrays."""
    return f"""(
        SELECT *, CASE WHEN plays >= 0 THEN ln(1 + plays) END AS log_plays
        FROM (SELECT *, {number("playcount")} AS plays, {list_entries_sql("tags")} AS tag_list,
                     {list_entries_sql("similar_tracks")} AS similar_list
              FROM {table}))"""


TRACKS_CTE = f"""
tracks AS {parse_tracks_sql("raw_tracks")},
held AS (
    SELECT track_id, artist, 'tags' AS list_name, unnest(tag_list) AS entry FROM tracks
    UNION ALL SELECT track_id, artist, 'similar_tracks', unnest(similar_list) FROM tracks),
entry_ranking AS (
    SELECT list_name, entry, count(*) AS tracks,
           row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, entry) AS place
    FROM held GROUP BY list_name, entry)"""

CORRELATIONS_QUERY = """
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation
FROM all_values AS a JOIN all_values AS b USING (track_id) WHERE a.feature < b.feature GROUP BY a.feature, b.feature"""

REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT ON (request_id) request_id, model_name, model_version, {json_object_sql("request")} AS body, response,
           CASE WHEN isfinite(latency_ms) THEN latency_ms END AS latency, {to_utc_sql("ts")} AS at_utc,
           at_utc::DATE AS utc_day, at_utc >= TIMESTAMP '2025-03-08' AS is_current
    FROM request_logs),
members AS (
    SELECT request_id, model_name, at_utc, utc_day, is_current, member.key AS feature,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER'
                WHEN member.type = 'VARCHAR' THEN 'STRING' ELSE 'OTHER' END AS kind,
           CASE WHEN kind = 'NUMBER' THEN try_cast(member.value AS DOUBLE) END AS number,
           CASE WHEN kind = 'STRING' THEN member.value ->> '$' END AS text
    FROM requests, json_each(body) AS member WHERE member.type <> 'NULL'),
scores AS (
    SELECT * FROM (SELECT model_name, utc_day, is_current, unnest(response.similar_tracks).score AS score FROM requests)
    WHERE isfinite(score))"""

SCHEMA_VIOLATIONS_CTE = """
rules AS (SELECT * FROM stored_schemas WHERE schema_version = '1.0.0'),
checked AS (SELECT * FROM requests WHERE body IS NOT NULL AND model_name IN (SELECT model_name FROM rules)),
findings AS (
    SELECT request_id, feature, 'new_feature' AS anomaly FROM members ANTI JOIN rules USING (model_name, feature)
    UNION ALL SELECT request_id, feature, 'wrong_type' FROM members JOIN rules USING (model_name, feature)
              WHERE kind <> feature_type
    UNION ALL SELECT request_id, feature, 'out_of_domain' FROM members JOIN rules USING (model_name, feature)
              WHERE NOT list_contains(allowed_values, text)
    UNION ALL SELECT request_id, feature, CASE WHEN required THEN 'low_presence' ELSE 'optional' END
              FROM checked JOIN rules USING (model_name) ANTI JOIN members USING (request_id, feature))"""

METRIC_POINTS_CTE = f"""
points AS (
    SELECT DISTINCT model_name, metric, replica_name, {to_utc_sql("ts")} AS ts, value
    FROM metric_points WHERE isfinite(value))"""


def aligned_windows_sql(interval: str) -> str:
    """Return a query that aggregates metric points into tumbling windows."""
    return f"""
WITH {METRIC_POINTS_CTE}
SELECT model_name, metric, time_bucket(INTERVAL '{interval}', ts) AS window_start, count(*) AS points,
       avg(value) AS mean_value, last(value ORDER BY ts, value) - first(value ORDER BY ts, value) AS delta
FROM points GROUP BY ALL"""


def sustained_breaches_sql(keys: str, condition: str) -> str:
    """Return a query that finds threshold breaches sustained for at least five minutes."""
    return f"""
WITH {METRIC_POINTS_CTE},
readings AS (SELECT *, {condition} AS breach FROM (SELECT {keys}, ts, max(value) AS value FROM points GROUP BY ALL)),
marked AS (
    SELECT *, coalesce(lag(breach) OVER in_order AND ts - lag(ts) OVER in_order <= INTERVAL 300 SECOND, false)
               AS goes_on
    FROM readings WINDOW in_order AS (PARTITION BY {keys} ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY {keys} ORDER BY ts) AS run FROM marked),
runs AS (SELECT *, min(ts) OVER (PARTITION BY {keys}, run) AS started_at FROM numbered WHERE breach)
SELECT {keys}, started_at, min(ts) FILTER (ts >= started_at + INTERVAL 300 SECOND) AS fired_at,
       max(ts) AS ended_at, count(*) AS readings, max(value) AS peak
FROM runs GROUP BY {keys}, started_at HAVING fired_at IS NOT NULL"""

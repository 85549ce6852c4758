"""DuckDB queries for the deterministic output columns of the corpus queries."""

_TEXTS_CTE = r"""
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)"""
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

STRONG_SECRET_FINDINGS = rf"""
WITH {_TEXTS_CTE},
kinds(place, kind, pattern, tested_group, shortest) AS (VALUES
    (1, 'assign', '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2, 6),
    (2, 'access', 'AKIA[A-Z0-9]+', 0, 20),
    (3, 'hex', '[0-9a-f]{{24,}}', 0, 24)
),
matches AS (
    SELECT doc_id, place, kind, shortest,
           generate_subscripts(regexp_extract_all(text, pattern), 1) AS number,
           unnest(regexp_extract_all(text, pattern)) AS found,
           unnest(regexp_extract_all(text, pattern, tested_group)) AS tested,
           unnest(regexp_split_to_array(text, pattern)) AS before
    FROM texts, kinds
),
spans AS (
    SELECT *, sum(length(before) + length(found)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM matches WHERE found IS NOT NULL
    QUALIFY length(tested) >= shortest
)
SELECT doc_id,
       count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(
           string_agg(concat_ws(':', kind, stop - length(found), stop), ',' ORDER BY stop - length(found), place), ''
       )) AS base_sha256
FROM texts LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

TEXT_MEASURES = rf"""
WITH {_TEXTS_CTE},
split AS (
    SELECT doc_id, text, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM texts
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM placed QUALIFY place >= 5
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place - back) AS n FROM repeated, range(5) AS steps(back) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# The held-out ids are expected in a view ``held_out_ids``, because DuckDB has no CRC-32.
UNIGRAM_SCORES = f"""
WITH {_TEXTS_CTE},
tokens AS (
    SELECT number, doc_id, coalesce(doc_id IN (FROM held_out_ids), false) AS held_out,
           unnest(list_append(regexp_extract_all(lowered, {_WORD_PATTERN}), '')) AS token
    FROM (SELECT *, row_number() OVER () AS number FROM texts)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5)::DOUBLE / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, n
"""

SOURCE_SIZES = f"""
WITH {_TEXTS_CTE}
SELECT doc_id, len(regexp_extract_all(text, {_WORD_PATTERN})) AS size,
       sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM texts
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

EXACT_DUPLICATE_GROUPS = f"""
WITH {_TEXTS_CTE}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(lowered) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY lowered)
"""

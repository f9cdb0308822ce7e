"""Independent DuckDB SQL reference implementations of the corpus queries, used by tests to verify results.

The statements read `documents` and `benchmark`, and assume that `doc_id` is unique and non-null.
"""

from string import ascii_lowercase, ascii_uppercase

_CASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

COMMON_LINES_SQL = rf"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_CASE_TRANSLATE_ARGS}) AS line_key
    FROM lines),
judged AS (SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS gone FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

REPEATED_WORDS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS run_words FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
repeats AS (SELECT *, run_words = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_repeat FROM runs),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_no,
           regexp_extract_all(translate(coalesce(text, ''), {_CASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
words AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words),
tested AS (SELECT DISTINCT item_id, run FROM runs WHERE doc_id IS NULL AND len(run) = least(n_words, 10)),
probes AS (
    SELECT doc_id, place, run, unnest((SELECT list(DISTINCT len(run)) FROM tested)) AS run_words
    FROM runs WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(tested.run))) AS hit
    FROM probes JOIN tested ON probes.run[:run_words] = tested.run)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""

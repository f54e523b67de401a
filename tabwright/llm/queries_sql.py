"""DuckDB SQL reference implementations of the exact corpus queries, not optimized for scale."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

BENCHMARK_OVERLAPS = rf"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark),
split AS (
    SELECT *, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM split WHERE is_item AND len(words) > 0),
stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) + 1)]) AS passage
    FROM split, (SELECT DISTINCT size FROM windows) WHERE NOT is_item),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (size, passage))
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE NOT is_item GROUP BY doc_id"""

REPEATED_WORDS = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest([words[i:i + 19] FOR i IN range(1, len(words) - 18)]) AS passage
    FROM split),
judged AS (
    SELECT doc_id, word, place, passage IS NOT NULL
           AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM places),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^ \t-\r]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

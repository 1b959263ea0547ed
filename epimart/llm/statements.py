"""Independent DuckDB SQL reference implementations of selected corpus queries, used in tests."""

EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM contents
WINDOW copies AS (PARTITION BY content)
"""

REPEATED_LINES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS own
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS owner
    FROM (SELECT DISTINCT key, doc_id FROM keyed WHERE length(key) >= 40)
    GROUP BY key HAVING count(*) >= 5
), judged AS (
    SELECT *, owner IS NOT NULL AND doc_id IS DISTINCT FROM owner AS dropped
    FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
"""

# Compares every pair of documents that share a shingle. Assumes that ids are unique.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        [concat_ws(' ', words[i], words[i + 1], words[i + 2])
         FOR i IN range(1, greatest(len(words) - 2, 1) + 1)]) END AS shingles
    FROM worded
), entries AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id
    FROM entries AS one JOIN entries AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 100 * count(*) >= 85 * (one.n + other.n - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, links.other_id FROM reached JOIN links ON reached.other_id = one_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)
"""

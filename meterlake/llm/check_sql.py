"""Independent DuckDB SQL reference implementations of two reports. Both assume unique ids."""

_LOWER_CASE = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz')"""
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
patterns AS (
    SELECT item_id::VARCHAR AS item, words[start:start + 9] AS pattern
    FROM (SELECT item_id, words, unnest(range(1, greatest(len(words) - 8, 2))) AS start
          FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark) WHERE len(words) > 0)
), passages AS (
    SELECT doc_id, start, words[start:start + width - 1] AS pattern
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(pattern)) FROM patterns)) AS width
          FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM docs))
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + len(pattern))) AS place
    FROM passages JOIN patterns USING (pattern)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY ALL
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS start
          FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents) WHERE len(words) > 0)
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS here FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(here) AS component_id, doc_id = min(here) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id, n
"""

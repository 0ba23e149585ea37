"""Brute-force DuckDB reference queries that give the tests exact results for some corpus jobs."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_WORDS_WITHOUT_PUNCTUATION = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ')
         FOR i IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 75 * (a.size + b.size - shared.size)),
reached AS (
    SELECT one, other FROM links
    UNION SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    coalesce((SELECT min(other) FROM reached WHERE one = doc_id), doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH
texts AS (SELECT doc_id, {_WORDS_WITHOUT_PUNCTUATION} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_WITHOUT_PUNCTUATION} AS words, least(len(words), 10) AS span FROM benchmark),
windows AS (
    SELECT item_id, span,
        unnest([words[i:i + span - 1] FOR i IN generate_series(1, len(words) - span + 1)]) AS run
    FROM items WHERE span > 0),
runs AS (
    SELECT doc_id, unnest([
        {{'place': i, 'run': words[i:i + span - 1]}}
        FOR i IN generate_series(1, len(words) - span + 1)]) AS found
    FROM texts, (SELECT DISTINCT span FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(found.place, found.place + span)) AS place
    FROM runs JOIN windows ON found.run = windows.run),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

WORD_COUNT_SCORES = f"""
WITH
tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, ' ')) AS token FROM documents),
counts AS (
    SELECT token, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, train_tokens
"""

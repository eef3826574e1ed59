"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^ \x09-\x0D]+')"
_LOWER_CASE_WORDS_SQL = _WORDS_SQL.replace(
    "text", f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_CASE_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM split
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

# Unigram columns of ``document_likelihoods``. DuckDB has no CRC-32, so a ``folds`` table supplies the holdout flag.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_LOWER_CASE_WORDS_SQL}, '')) AS word
                FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT word, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY word)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (word) GROUP BY doc_id, held_out
"""

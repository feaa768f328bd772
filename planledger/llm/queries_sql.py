"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
SELECT doc_id, first_value(doc_id) OVER ranking AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER ranking = 1 AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
WINDOW equal AS (PARTITION BY normalised), ranking AS (equal ORDER BY length(whole) DESC, doc_id NULLS LAST)
"""

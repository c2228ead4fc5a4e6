"""DuckDB reference SQL for some queries' expected results, over views named after the tables."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

ARCHIVED_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT *, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) & 31)
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM records
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
"""

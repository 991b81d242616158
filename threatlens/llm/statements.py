"""Reference DuckDB SQL for selected queries, used to compute expected results in tests.

The statements favour readability over performance and expect each table as a view of the same name.
"""

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

ARCHIVED_PAYLOADS_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to, url, NULL::VARCHAR AS error
FROM compared
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, len(shingles) AS n_shingles, shingles
    FROM (
        SELECT doc_id,
            if(len(words) < 2, words, list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:])]))
                AS shingles
        FROM worded
    )
), postings AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

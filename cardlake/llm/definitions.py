"""DuckDB reference implementations of the corpus queries expressible in SQL, not built to scale."""

EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# Omits the constant columns and the checksum, which has no DuckDB equivalent.
SHARD_ASSIGNMENT_SQL = """
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size FROM documents
), placed AS (
    SELECT *, (2 * sum(size) OVER in_order - size) * 40 // (2 * sum(size) OVER ()) AS shard
    FROM sized
    WINDOW in_order AS (ORDER BY doc_id NULLS LAST ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, shard::INTEGER AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id NULLS LAST) - 1 AS slot
FROM placed
"""

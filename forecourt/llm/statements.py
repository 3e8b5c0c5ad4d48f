"""DuckDB SQL reference implementations of two corpus queries, used to verify results in tests."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_dot_product(asked.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS length FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four_words AS shingle
    FROM placed
    WINDOW four_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(length - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reachable (start, doc_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT start, partner FROM reachable JOIN links USING (doc_id)
)
SELECT sizes.doc_id, n_shingles, min(reachable.doc_id) AS component_id
FROM sizes JOIN reachable ON start = sizes.doc_id
GROUP BY sizes.doc_id, n_shingles
"""

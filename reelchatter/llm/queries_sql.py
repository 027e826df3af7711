"""The corpus queries that SQL can state, in DuckDB's dialect. The tests compare the two."""

NEAREST_VECTORS = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS levels
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.levels, other.levels)::BIGINT AS score
    FROM quantized asked JOIN quantized other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(origin) AS component_id,
       doc_id = min(origin) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

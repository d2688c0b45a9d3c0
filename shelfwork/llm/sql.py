"""DuckDB SQL equivalents of the corpus queries that can be expressed in plain SQL."""

ARCHIVED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest),
                     page_id) AS refers_to
    FROM measured
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

NEAREST_EMBEDDINGS_SQL = """
WITH component AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           CAST(floor(256 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, CAST(sum(asked.x * other.x) AS BIGINT) AS score
    FROM component AS asked JOIN component AS other USING (dimension)
    WHERE asked.vec_id % 50 = 0 AND asked.vec_id <> other.vec_id
    GROUP BY ALL
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n + 1:n + 5], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled
), linked AS (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT neighbour, origin FROM reached JOIN linked USING (doc_id)
)
SELECT doc_id, (SELECT count(*) FROM shingled WHERE doc_id = reached.doc_id) AS n_shingles,
       min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached GROUP BY doc_id
"""

"""Brute-force DuckDB reference queries for the similarity reports, with no candidate pruning.

Intended for validating results on small tables with unique, non-null IDs.
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word,
        lead(word, 1) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, len(embedding) AS dimensions, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y USING (label, dimensions)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.93
), degrees AS (
    SELECT vec_id, count(b) AS n_links
    FROM embeddings LEFT JOIN links ON a = vec_id
    GROUP BY vec_id
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, n_links, min(other) AS component_id, vec_id = min(other) AS kept
FROM degrees JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
"""

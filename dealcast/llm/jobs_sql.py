"""DuckDB reference queries for the corpus job columns that can be expressed in SQL."""

BASE_LICENSE_PHRASES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), places AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER w = 'rights' AND lead(word, 2) OVER w = 'reserved' THEN 'reserved'
    END AS label
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, any_value(n_words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts)
LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""

NEAREST_EMBEDDINGS = """
WITH raw AS (
    SELECT vec_id, unnest(range(len(embedding))) AS axis, CAST(unnest(embedding) AS DOUBLE) AS x FROM embeddings
), components AS (
    SELECT vec_id, axis, TRY_CAST(floor(1024 * x) AS BIGINT) AS x FROM raw
    WHERE vec_id NOT IN (SELECT vec_id FROM raw WHERE x IS NULL OR NOT isfinite(x))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(sum(q.x * c.x) AS BIGINT) AS score
    FROM components q JOIN components c ON q.axis = c.axis AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY q.vec_id, c.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""

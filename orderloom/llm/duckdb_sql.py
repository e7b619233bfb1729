"""Brute-force DuckDB reference SQL for the corpus queries with exact, deterministic results."""

from string import ascii_lowercase, ascii_uppercase

_TEXTS = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_CASES = f"'{ascii_uppercase}', '{ascii_lowercase}'"

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum(list_transform(q.weights, lambda w, i: w * v.weights[i])), 0) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""

EXACT_DUPLICATES = f"""
WITH {_TEXTS}
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE {_TEXTS}, split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_CASES}), '[^\x20\x09-\x0D]+') AS words
    FROM texts
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER ahead, lead(word, 2) OVER ahead,
                     lead(word, 3) OVER ahead) AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM reachable JOIN sizes USING (doc_id)
GROUP BY ALL
"""

REPEATED_LINES = rf"""
WITH {_TEXTS}, lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM texts)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        {_CASES}) AS key
    FROM lines
), recurring AS (
    SELECT key, max(doc_id) AS keeper
    FROM keyed
    WHERE length(key) >= 40
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN recurring USING (key)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

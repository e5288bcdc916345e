"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace(
        {_ASCII_LOWER.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines),
widespread AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(keeper <> doc_id, false) AS dropped
    FROM keyed LEFT JOIN widespread USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER.format("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# Hex-encode the text (two digits per byte) so that string functions can slice it by byte.
DEDUPLICATED_SUBSTRINGS = """
WITH spelled AS (
    SELECT DISTINCT doc_id, hex(coalesce(text, '')) AS digits FROM documents),
placed AS (
    SELECT doc_id, unnest(regexp_extract_all(digits, '..')) AS byte,
        unnest(range(strlen(digits) // 2)) AS place
    FROM spelled),
heads AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS head
    FROM placed),
copies AS (
    SELECT doc_id, place, byte, strlen(head) = 200
        AND row_number() OVER (PARTITION BY head ORDER BY doc_id, place) > 1 AS is_later
    FROM heads),
covered AS (
    SELECT *, bool_or(is_later) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS removed
    FROM copies),
marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place)
        AS opens
    FROM covered),
totals AS (
    SELECT doc_id, count(*) AS n_bytes, count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (opens) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY doc_id)
SELECT doc_id, coalesce(n_bytes, 0) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
    coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM documents LEFT JOIN totals USING (doc_id)
"""

_IS_FINITE_SQL = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"
_QUANTIZE_SQL = "list_transform(embedding, lambda x: floor({} * x::DOUBLE)::BIGINT)"

_ASSIGN_STEP_SQL = """
assigned_{step} AS (
    SELECT vec_id, vector, cluster, centroid, list_sum(list_transform(
        vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM vectors, centroids_{step}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""

_UPDATE_STEP_SQL = """
centroids_{next} AS (
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM centroids_{step} LEFT JOIN (
        SELECT cluster, list((total - (total % n + n) % n) // n ORDER BY i)::BIGINT[] AS mean
        FROM (
            SELECT cluster, i, sum(vector[i]) AS total, count(*) AS n
            FROM assigned_{step}, range(1, 65) AS dimensions(i) GROUP BY ALL)
        GROUP BY cluster) USING (cluster))"""

VECTOR_CLUSTERS = f"""
WITH vectors AS (
    SELECT vec_id, {_QUANTIZE_SQL.format(64)} AS vector
    FROM embeddings WHERE len(embedding) = 64 AND {_IS_FINITE_SQL}),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster,
        vector AS centroid
    FROM vectors QUALIFY cluster < 16),
{"".join(f"{_ASSIGN_STEP_SQL},{_UPDATE_STEP_SQL},".format(step=step, next=step + 1) for step in range(3))}
{_ASSIGN_STEP_SQL.format(step=3)}
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""

HARD_NEGATIVES = f"""
WITH vectors AS (
    SELECT vec_id, label, {_QUANTIZE_SQL.format(256)} AS vector
    FROM embeddings WHERE label IS NOT NULL AND {_IS_FINITE_SQL}),
scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        coalesce(list_sum(list_transform(a.vector, lambda x, i: x * b.vector[i])), 0)::BIGINT
            AS score
    FROM vectors a, vectors b WHERE a.vec_id % 50 = 0 AND a.vec_id <> b.vec_id),
positives AS (
    SELECT * FROM scores WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT
        AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

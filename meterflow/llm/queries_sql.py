"""DuckDB equivalents of the named corpus queries that can be fully expressed in SQL."""

NEAR_COPY_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT node, doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) END AS shingles
    FROM worded
), held AS (
    SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other, count(*) = greatest(a.size, b.size) AS is_copy
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    UNION SELECT node, node, true FROM sets
), reached AS (
    SELECT node, other FROM links
    UNION SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(o.doc_id) FROM reached r JOIN sets o ON o.node = r.other
        WHERE r.node = s.node) AS component_id,
    (SELECT min(o.doc_id) FROM links l JOIN sets o ON o.node = l.other
        WHERE l.node = s.node AND l.is_copy) AS copy_of
FROM sets s
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) q
    JOIN vectors v ON v.vec_id != q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), placed AS (
    SELECT lang, unnest([all_words[i:i + 4] FOR i IN range(1, len(all_words) + 1)]) AS ahead
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS all_words FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, ahead[1:size] AS words, count(*) AS f
    FROM placed JOIN range(1, 6) sizes(size) ON size <= len(ahead)
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts WHERE len(words) > 1 AND f >= 100
), scored AS (
    SELECT c.lang, phrase, a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) totals
        ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored s
WHERE NOT EXISTS (
    SELECT 1 FROM candidates longer
    WHERE longer.lang = s.lang AND longer.phrase != s.phrase AND longer.a >= s.a
        AND contains(' ' || longer.phrase || ' ', ' ' || s.phrase || ' '))
QUALIFY rank <= 2000
"""


def _assignment(number: int) -> str:
    return f"""assigned{number} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((x - e) * (x - e)) AS distance
    FROM components JOIN codebooks{number} USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""


def _moved_entries(number: int) -> str:
    return f"""codebooks{number + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, e) AS e
    FROM codebooks{number} LEFT JOIN (
        SELECT part, entry, place, sum(x) AS total, count(*) AS n
        FROM components JOIN assigned{number} USING (vec_id, part)
        GROUP BY ALL) USING (part, entry, place)
)"""


COMPRESSED_VECTORS = f"""
WITH vectors AS (
    SELECT * FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, 8 * place // len(embedding) AS part, place,
        floor(4096 * embedding[place + 1]::DOUBLE)::HUGEINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM vectors)
), codebooks0 AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS e
    FROM components
    QUALIFY entry < 16
), {", ".join(f"{_assignment(number)}, {_moved_entries(number)}" for number in range(6))},
{_assignment(6)}
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(e, ',' ORDER BY part, entry, place)) FROM codebooks6)
        AS codebooks_sha256
FROM vectors JOIN (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM assigned6
    GROUP BY vec_id) USING (vec_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(hex, 5 * (i // 4) + 1, 5))::BIGINT >> (15 - 5 * (i % 4))) % 32]
        FOR i IN range(32)], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
"""

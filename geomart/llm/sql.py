"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)"""

NEAR_DUPLICATE_CLUSTERS = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS list
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(list[first:first + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(list) - 1, 2))) AS first FROM words WHERE len(list) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
SELECT doc_id, n_shingles, min(node) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + (('0x' || substr(digest, 1 + n // 4 * 5, 5))::INT >> (15 - n % 4 * 5)) % 32, 1)
        FOR n IN range(32)], '') AS payload_digest,
    IF(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM (SELECT *, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS first_id
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

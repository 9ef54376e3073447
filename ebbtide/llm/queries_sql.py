"""Plain DuckDB statements of the corpus queries whose result SQL can state. The tests compare the two."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           max(page_id) OVER (PARTITION BY payload) AS latest
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
), records AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM latest AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN latest END AS refers_to
FROM records
"""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), stretches AS (
    SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT doc, item_id, unnest(range(place, place + width)) AS word
        FROM stretches JOIN windows USING (width, phrase)
    )
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc)
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS doc, doc_id,
           regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc, doc_id, list_distinct(
        [array_to_string(words[i : i + 3], ' ') FOR i IN range(1, 1 + greatest(len(words) - 3, sign(len(words))))]
    ) AS shingles
    FROM texts
), holders AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other FROM holders a JOIN holders b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc, doc AS other FROM sets
    UNION SELECT reached.doc, links.other FROM reached JOIN links ON reached.other = links.doc
), components AS (
    SELECT doc, min(other) AS eldest, count(*) AS component_size FROM reached GROUP BY doc
)
SELECT own.doc_id, len(own.shingles) AS n_shingles, chosen.doc_id AS component_id, component_size,
       own.doc = eldest AS kept
FROM components JOIN sets own USING (doc) JOIN sets chosen ON chosen.doc = eldest
"""

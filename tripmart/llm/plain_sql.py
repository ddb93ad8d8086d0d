"""Queries stated a second time in plain SQL, which the tests run on DuckDB and compare."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size
    FROM split
    WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT
        doc_id, item_id, size,
        unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])
            AS text
    FROM split, sizes
    WHERE item_id IS NULL OR size = least(len(words), 10)
), hits AS (
    SELECT found.doc_id, item.item_id::VARCHAR AS item,
        unnest(range(found.start, found.start + found.size)) AS word
    FROM windows AS found JOIN windows AS item USING (text)
    WHERE found.doc_id IS NOT NULL AND item.item_id IS NOT NULL
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE item_id IS NULL
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id)
        AS original
    FROM payloads
)
SELECT
    page_id, payload_bytes, payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM originals
"""

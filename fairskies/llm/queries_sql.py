"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER copies, page_id), NULL) AS original
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
    original AS refers_to, NULL::VARCHAR AS fault
FROM originals
"""

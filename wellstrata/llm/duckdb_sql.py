"""DuckDB reference queries for independently validating the results that can be expressed in SQL."""

from __future__ import annotations

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS latest FROM payloads),
marked AS (SELECT *, strlen(payload) >= 1000 AND page_id < latest AS revisits FROM grouped)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, latest, NULL) AS refers_to
FROM marked
"""

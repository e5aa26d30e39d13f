WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, ''))::BIGINT AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS repeats
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(repeats, 'revisit', 'response') AS record_type,
    if(repeats, first_id, NULL) AS refers_to, NULL::VARCHAR AS problem
FROM compared

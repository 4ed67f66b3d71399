SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + (('0x' || hashed[1 + n // 4 * 5:5 + n // 4 * 5])::INT >> (15 - n % 4 * 5)) % 32]
           FOR n IN range(32)], '') AS payload_digest,
       IF(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM (
    SELECT page_id, payload, sha1(payload) AS hashed, min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)

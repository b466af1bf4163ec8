-- Copies landed under new ids: every member of a group of equal rows but the smallest id.
SELECT 'board_pages' AS source, id, first_id FROM (
    SELECT page_id AS id, min(page_id) OVER (PARTITION BY spoken_language, board_language, url, fetched_at, http_status, html) AS first_id
    FROM board_pages
) WHERE id <> first_id
UNION ALL
SELECT 'library_payloads', id, first_id FROM (
    SELECT payload_id AS id, min(payload_id) OVER (PARTITION BY account_id, kind, fetched_at, http_status, body) AS first_id
    FROM library_payloads
) WHERE id <> first_id

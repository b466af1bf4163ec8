-- Pages and library responses landed more than an hour after fetching.
SELECT 'board_pages' AS source, page_id AS id, timezone('UTC', fetched_at) AS fetched_at, timezone('UTC', landed_at) AS landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM board_pages WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
UNION ALL
SELECT 'library_payloads', payload_id, timezone('UTC', fetched_at), timezone('UTC', landed_at),
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT)
FROM library_payloads WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000

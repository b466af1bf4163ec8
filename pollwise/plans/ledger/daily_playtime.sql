-- Minutes, distinct games and rows recorded per account per UTC day.
SELECT account_id, CAST(timezone('UTC', create_time) AS DATE) AS date,
       CAST(coalesce(sum(playtime), 0) AS BIGINT) AS minutes,
       count(DISTINCT appid) AS games, count(*) AS rows
FROM play_ledger
GROUP BY 1, 2

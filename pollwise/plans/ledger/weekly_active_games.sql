-- Games that gained time and minutes gained per account and Monday-start week.
SELECT account_id, CAST(date_trunc('week', CAST(timezone('UTC', create_time) AS DATE)) AS DATE) AS week_start,
       count(DISTINCT appid) AS active_games, CAST(sum(playtime) AS BIGINT) AS minutes
FROM play_ledger
WHERE playtime > 0
GROUP BY 1, 2

-- Recorded minutes, latest last-played time and rows per account and game id.
WITH totals AS (
    SELECT account_id, appid,
           CAST(sum(playtime) AS BIGINT) AS playtime, CAST(sum(playtime_windows) AS BIGINT) AS playtime_windows,
           CAST(sum(playtime_mac) AS BIGINT) AS playtime_mac, CAST(sum(playtime_linux) AS BIGINT) AS playtime_linux,
           CAST(max(rtime_last_played) AS BIGINT) AS max_rtime_last_played, count(*) AS rows
    FROM play_ledger GROUP BY account_id, appid
)
SELECT * FROM totals

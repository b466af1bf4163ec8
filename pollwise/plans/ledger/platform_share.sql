-- Recorded minutes and share per desktop platform per account.
WITH s AS (
    SELECT account_id,
           CAST(coalesce(sum(playtime_windows), 0) AS BIGINT) AS windows,
           CAST(coalesce(sum(playtime_mac), 0) AS BIGINT) AS mac,
           CAST(coalesce(sum(playtime_linux), 0) AS BIGINT) AS linux
    FROM play_ledger GROUP BY account_id
)
SELECT account_id, windows, mac, linux,
       CASE WHEN windows + mac + linux > 0 THEN windows / (windows + mac + linux) END AS windows_share,
       CASE WHEN windows + mac + linux > 0 THEN mac / (windows + mac + linux) END AS mac_share,
       CASE WHEN windows + mac + linux > 0 THEN linux / (windows + mac + linux) END AS linux_share
FROM s

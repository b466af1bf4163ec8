-- Ledger rows breaking the table contract, one row per row and rule.
SELECT id, 'missing' AS rule FROM play_ledger WHERE account_id IS NULL OR appid IS NULL
UNION ALL
SELECT id, 'too_long' FROM play_ledger WHERE length(appid) > 255 OR length(game_name) > 255
UNION ALL
SELECT id, 'duplicate' FROM (
    SELECT id, min(id) OVER (PARTITION BY account_id, appid, game_name, playtime, playtime_windows, playtime_mac,
                                          playtime_linux, rtime_last_played, create_time) AS first_id
    FROM play_ledger
) WHERE id > first_id

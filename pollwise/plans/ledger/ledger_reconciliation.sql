-- Current library counters whose lifetime minutes differ from the ledger's sum.
WITH judged AS (
    SELECT payload_id, account_id, fetched_at, body,
        CASE
            WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
            WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN json_type(body, '$.response.games') IS DISTINCT FROM 'ARRAY' THEN 'no_games'
            WHEN list_bool_or(list_transform(json_extract(body, '$.response.games[*]'),
                 lambda g: NOT list_has_all(json_keys(g), ['appid', 'name', 'img_icon_url', 'playtime_forever',
                      'playtime_windows_forever', 'playtime_mac_forever', 'playtime_linux_forever',
                      'rtime_last_played']))) THEN 'missing_field'
        END AS reason
    FROM library_payloads
    WHERE kind = 'owned_games'
), games AS (
    SELECT payload_id, account_id, fetched_at, json_extract(body, '$.response.games[*]') AS arr
    FROM judged WHERE reason IS NULL
), elements AS (
    SELECT payload_id, account_id, fetched_at,
           unnest(generate_series(0, len(arr) - 1)) AS pos, unnest(arr) AS g
    FROM games
), flat AS (
SELECT payload_id, CAST(pos AS INTEGER) AS pos, account_id, timezone('UTC', fetched_at) AS snapshot_at,
       CAST(TRY_CAST(json_extract_string(g, '$.appid') AS BIGINT) AS VARCHAR) AS appid,
       json_extract_string(g, '$.name') AS game_name,
       json_extract_string(g, '$.img_icon_url') AS img_icon_url,
       TRY_CAST(json_extract_string(g, '$.playtime_forever') AS BIGINT) AS playtime_forever,
       TRY_CAST(json_extract_string(g, '$.playtime_windows_forever') AS BIGINT) AS playtime_windows_forever,
       TRY_CAST(json_extract_string(g, '$.playtime_mac_forever') AS BIGINT) AS playtime_mac_forever,
       TRY_CAST(json_extract_string(g, '$.playtime_linux_forever') AS BIGINT) AS playtime_linux_forever,
       TRY_CAST(json_extract_string(g, '$.rtime_last_played') AS BIGINT) AS rtime_last_played
FROM elements
),
newest AS (
    SELECT account_id, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id
    FROM judged WHERE reason IS NULL GROUP BY account_id
), snapshot AS (
    SELECT f.account_id, f.appid,
           arg_max(f.snapshot_at, f.pos) AS snapshot_at, arg_max(f.game_name, f.pos) AS game_name,
           arg_max(f.img_icon_url, f.pos) AS img_icon_url,
           arg_max(f.playtime_forever, f.pos) AS playtime_forever,
           arg_max(f.playtime_windows_forever, f.pos) AS playtime_windows_forever,
           arg_max(f.playtime_mac_forever, f.pos) AS playtime_mac_forever,
           arg_max(f.playtime_linux_forever, f.pos) AS playtime_linux_forever,
           arg_max(f.rtime_last_played, f.pos) AS rtime_last_played
    FROM flat f JOIN newest n USING (account_id, payload_id)
    GROUP BY f.account_id, f.appid
)
, totals AS (
    SELECT account_id, appid, CAST(sum(playtime) AS BIGINT) AS playtime, CAST(max(rtime_last_played) AS BIGINT) AS max_rt
    FROM play_ledger GROUP BY 1, 2
)
SELECT s.account_id, s.appid, s.playtime_forever AS snapshot_minutes, t.playtime AS ledger_minutes,
       s.playtime_forever - t.playtime AS drift, coalesce(s.rtime_last_played = t.max_rt, false) AS same_last_played
FROM snapshot s LEFT JOIN totals t USING (account_id, appid)
WHERE NOT coalesce(s.playtime_forever = t.playtime, false)

-- Cumulative counters lower than in the same game's previous distinct response.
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
), best AS (
    SELECT account_id, snapshot_at, max(payload_id) AS payload_id FROM flat GROUP BY 1, 2
), dgames AS (
    SELECT f.account_id, f.snapshot_at, f.appid,
           arg_max(f.playtime_forever, f.pos) AS playtime_forever, arg_max(f.rtime_last_played, f.pos) AS rtime_last_played
    FROM flat f JOIN best b USING (account_id, snapshot_at, payload_id) GROUP BY 1, 2, 3
)
, lagged AS (
    SELECT *, lag(playtime_forever) OVER w AS prev_pt, lag(rtime_last_played) OVER w AS prev_rt
    FROM dgames WINDOW w AS (PARTITION BY account_id, appid ORDER BY snapshot_at)
)
SELECT account_id, appid, snapshot_at, 'playtime_forever' AS counter, prev_pt AS prev_value, playtime_forever AS value
FROM lagged WHERE playtime_forever < prev_pt
UNION ALL
SELECT account_id, appid, snapshot_at, 'rtime_last_played', prev_rt, rtime_last_played
FROM lagged WHERE rtime_last_played < prev_rt

-- Game ids seen under two or more exact names in the ledger or landed responses.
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
)
, obs AS (
    SELECT appid, game_name AS name, timezone('UTC', create_time) AS t FROM play_ledger WHERE game_name IS NOT NULL
    UNION ALL
    SELECT appid, game_name, snapshot_at FROM flat WHERE game_name IS NOT NULL
), per_name AS (SELECT appid, name, min(t) AS first_t, max(t) AS last_t FROM obs GROUP BY 1, 2)
SELECT appid, count(*) AS names,
       arg_min(name, (first_t, name COLLATE C)) AS first_name,
       arg_min(name, (-epoch_us(last_t), name COLLATE C)) AS last_name
FROM per_name GROUP BY appid HAVING count(*) >= 2

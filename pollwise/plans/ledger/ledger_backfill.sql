-- Rows one ledger run per distinct valid response would append, in one pass of windows.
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
    SELECT account_id, fetched_at, max(payload_id) AS payload_id FROM judged WHERE reason IS NULL GROUP BY 1, 2
), snaps AS (
    SELECT f.account_id, f.appid, f.snapshot_at,
           arg_max(f.game_name, f.pos) AS game_name,
           arg_max(f.playtime_forever, f.pos) AS c1, arg_max(f.playtime_windows_forever, f.pos) AS c2,
           arg_max(f.playtime_mac_forever, f.pos) AS c3, arg_max(f.playtime_linux_forever, f.pos) AS c4,
           arg_max(f.rtime_last_played, f.pos) AS rt
    FROM flat f JOIN best b USING (payload_id) GROUP BY 1, 2, 3
), totals AS (
    SELECT account_id, appid, CAST(sum(playtime) AS BIGINT) AS s1, CAST(sum(playtime_windows) AS BIGINT) AS s2,
           CAST(sum(playtime_mac) AS BIGINT) AS s3, CAST(sum(playtime_linux) AS BIGINT) AS s4,
           CAST(max(rtime_last_played) AS BIGINT) AS t_max, true AS has_totals
    FROM play_ledger GROUP BY 1, 2
), marked AS (
    SELECT g.*, t.s1, t.s2, t.s3, t.s4, t.t_max, coalesce(t.has_totals, false) AS has_totals,
           max(g.rt) OVER w AS prev_max, row_number() OVER (PARTITION BY g.account_id, g.appid ORDER BY g.snapshot_at) = 1 AS is_first
    FROM snaps g LEFT JOIN totals t USING (account_id, appid)
    WINDOW w AS (PARTITION BY g.account_id, g.appid ORDER BY g.snapshot_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), emitted AS (
    SELECT *, CASE WHEN t_max IS NULL THEN prev_max WHEN prev_max IS NULL THEN t_max ELSE greatest(t_max, prev_max) END AS recorded
    FROM marked
)
SELECT account_id, appid, snapshot_at, game_name,
       coalesce(c1 - coalesce(last_value(c1 IGNORE NULLS) OVER w, s1), c1) AS playtime,
       coalesce(c2 - coalesce(last_value(c2 IGNORE NULLS) OVER w, s2), c2) AS playtime_windows,
       coalesce(c3 - coalesce(last_value(c3 IGNORE NULLS) OVER w, s3), c3) AS playtime_mac,
       coalesce(c4 - coalesce(last_value(c4 IGNORE NULLS) OVER w, s4), c4) AS playtime_linux,
       rt AS rtime_last_played
FROM emitted
WHERE (NOT has_totals AND is_first) OR recorded IS NULL OR (rt IS NOT NULL AND rt <> recorded)
WINDOW w AS (PARTITION BY account_id, appid ORDER BY snapshot_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

-- Owned-games responses that cannot serve as a snapshot, first failing rule.
SELECT payload_id, account_id, reason
FROM (
    SELECT payload_id, account_id,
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
) judged
WHERE reason IS NOT NULL

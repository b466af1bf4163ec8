-- Recently-played responses, one row per listed game.
WITH ok AS (
    SELECT payload_id, account_id, fetched_at, body FROM library_payloads
    WHERE kind = 'recent_games' AND http_status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), arrays AS (
    SELECT payload_id, account_id, fetched_at, json_extract(body, '$.response.games[*]') AS arr
    FROM ok WHERE json_type(body, '$.response.games') = 'ARRAY'
), elements AS (
    SELECT payload_id, account_id, fetched_at, unnest(generate_series(0, len(arr) - 1)) AS pos, unnest(arr) AS g FROM arrays
)
SELECT payload_id, CAST(pos AS INTEGER) AS pos, account_id, timezone('UTC', fetched_at) AS fetched_at,
       TRY_CAST(json_extract_string(g, '$.appid') AS BIGINT) AS appid, json_extract_string(g, '$.name') AS name,
       TRY_CAST(json_extract_string(g, '$.playtime_2weeks') AS BIGINT) AS playtime_2weeks
FROM elements

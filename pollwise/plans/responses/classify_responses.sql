-- Every landed response of every source labelled ok, missing or error.
WITH base AS (
    SELECT 'repo_payloads' AS source, payload_id AS id, fetched_at AS dated_at, http_status, body, CAST(NULL AS VARCHAR) AS kind FROM repo_payloads
    UNION ALL SELECT 'summary_replies', reply_id, requested_at, http_status, body, NULL FROM summary_replies
    UNION ALL SELECT 'library_payloads', payload_id, fetched_at, http_status, body, kind FROM library_payloads
    UNION ALL SELECT 'instance_payloads', payload_id, fetched_at, http_status, body, NULL FROM instance_payloads
    UNION ALL SELECT 'power_replies', reply_id, requested_at, http_status, body, NULL FROM power_replies
), j AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj,
           coalesce(http_status = 200, false) AS status_ok
    FROM base
), f AS (
    SELECT *,
        CASE WHEN obj THEN json_exists(body, '$.message') ELSE false END AS has_message,
        CASE WHEN obj THEN coalesce(json_type(body, '$.choices[0].message.content') = 'VARCHAR', false) ELSE false END AS has_content,
        CASE WHEN obj THEN coalesce(json_type(body, '$.response.games') = 'ARRAY', false) ELSE false END AS has_games,
        CASE WHEN obj THEN coalesce(json_extract_string(body, '$.code') = 'Success', false) ELSE false END AS code_ok,
        CASE WHEN obj THEN CASE WHEN json_exists(body, '$.msg') THEN json_extract_string(body, '$.msg') ELSE '未知错误' END END AS msg,
        CASE WHEN obj THEN json_extract_string(body, '$.message') END AS message_value,
        CASE WHEN obj THEN json_extract_string(body, '$.error.message') END AS error_message
    FROM j
), labels AS (
    SELECT source, id, dated_at,
        CASE WHEN source = 'repo_payloads' AND has_message THEN 'missing'
             WHEN NOT status_ok OR NOT obj THEN 'error'
             WHEN source IN ('instance_payloads', 'power_replies') AND NOT code_ok THEN 'error'
             WHEN source = 'summary_replies' AND NOT has_content THEN 'error'
             WHEN source = 'library_payloads' AND kind = 'owned_games' AND NOT has_games THEN 'missing'
             ELSE 'ok' END AS label,
        CASE WHEN source = 'repo_payloads' AND has_message THEN message_value
             WHEN source IN ('instance_payloads', 'power_replies') AND status_ok AND obj AND NOT code_ok THEN msg
             WHEN source = 'summary_replies' THEN error_message END AS message
    FROM f
)
SELECT source, id, label, message FROM labels

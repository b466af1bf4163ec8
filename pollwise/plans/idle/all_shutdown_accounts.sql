-- Per usable account: instances and whether all are shut down.
WITH pages AS (
    SELECT payload_id, account_id, poll_id, page_index, fetched_at, body,
           coalesce(http_status = 200, false) AS status_ok,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj_ok
    FROM instance_payloads
), pages2 AS (
    SELECT *,
        CASE WHEN obj_ok THEN coalesce(json_extract_string(body, '$.code') = 'Success', false) ELSE false END AS code_ok,
        CASE WHEN obj_ok THEN CASE WHEN json_exists(body, '$.msg') THEN json_extract_string(body, '$.msg') ELSE '未知错误' END END AS msg,
        CASE WHEN obj_ok THEN TRY_CAST(json_extract_string(body, '$.data.max_page') AS BIGINT) END AS max_page,
        CASE WHEN obj_ok AND json_type(body, '$.data.list') = 'ARRAY' THEN json_extract(body, '$.data.list[*]') END AS items
    FROM pages
), inst AS (
    SELECT payload_id, account_id, poll_id, page_index, CAST(pos AS INTEGER) AS pos,
           json_extract_string(e, '$.uuid') AS uuid, json_extract_string(e, '$.status') AS status,
           TRY_CAST(json_extract_string(e, '$.stopped_at.Valid') AS BOOLEAN) AS valid,
           json_extract_string(e, '$.stopped_at.Time') AS t
    FROM (SELECT payload_id, account_id, poll_id, page_index,
                 unnest(generate_series(0, len(items) - 1)) AS pos, unnest(items) AS e
          FROM pages2 WHERE status_ok AND obj_ok AND code_ok AND items IS NOT NULL)
), inst2 AS (
    SELECT payload_id, account_id, poll_id, page_index, pos, uuid, status, valid,
           CASE WHEN valid AND regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', TRY_CAST(t AS TIMESTAMPTZ)) END AS stop_time
    FROM inst
), inst3 AS (
    SELECT *, NOT (coalesce(valid, false) AND stop_time IS NULL) AS time_ok FROM inst2
), polls AS (
    SELECT account_id, poll_id, timezone('UTC', min(fetched_at)) AS poll_time,
           bool_or(NOT status_ok) AS bad_status, bool_or(NOT obj_ok) AS bad_json, bool_or(NOT code_ok) AS bad_code,
           arg_min(msg, (page_index, payload_id)) FILTER (WHERE status_ok AND obj_ok AND NOT code_ok) AS message,
           coalesce(CAST(list_sort(list_distinct(list(page_index) FILTER (WHERE items IS NOT NULL))) AS BIGINT[]), []) AS pages, max(max_page) AS max_page
    FROM pages2 GROUP BY 1, 2
), time_bad AS (
    SELECT account_id, poll_id, bool_or(NOT time_ok) AS time_bad FROM inst3 GROUP BY 1, 2
), checks AS (
    SELECT p.*, coalesce(tb.time_bad, false) AS time_bad,
        CASE WHEN bad_status THEN 'status' WHEN bad_json THEN 'bad_json' WHEN bad_code THEN 'code'
             WHEN max_page IS NULL OR max_page < 1 OR pages <> generate_series(1, max_page) THEN 'missing_page' END AS reason
    FROM polls p LEFT JOIN time_bad tb USING (account_id, poll_id)
), latest AS (
    SELECT account_id, arg_max(poll_id, (poll_time, poll_id)) AS poll_id
    FROM checks WHERE poll_time <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1
), latest2 AS (
    SELECT c.* FROM checks c JOIN latest USING (account_id, poll_id)
), accepted AS (
    SELECT i.* FROM inst3 i JOIN latest2 l USING (account_id, poll_id) WHERE l.reason IS NULL AND NOT l.time_bad
), targets AS (
    SELECT account_id, arg_min(uuid, (stop_time, page_index, pos)) FILTER (WHERE stop_time < TIMESTAMP '2026-12-28 00:00:00') AS uuid,
           min(stop_time) FILTER (WHERE stop_time < TIMESTAMP '2026-12-28 00:00:00') AS stop_time,
           bool_and(coalesce(status = 'shutdown', false)) AS all_shutdown
    FROM accepted GROUP BY 1
), plan AS (
    SELECT account_id, 1 AS step, 'power_on' AS action, uuid AS instance_uuid, 'non_gpu' AS mode, CAST(NULL AS VARCHAR) AS shutdown_at
    FROM targets WHERE all_shutdown AND stop_time IS NOT NULL
    UNION ALL
    SELECT account_id, 2, 'timed_shutdown', uuid, NULL, '2027-01-01 08:15'
    FROM targets WHERE all_shutdown AND stop_time IS NOT NULL
)
SELECT l.account_id, count(a.pos) AS instances,
       coalesce(bool_and(coalesce(a.status = 'shutdown', false)) FILTER (WHERE a.pos IS NOT NULL), true) AS all_shutdown
FROM latest2 l LEFT JOIN accepted a USING (account_id, poll_id)
WHERE l.reason IS NULL AND NOT l.time_bad GROUP BY l.account_id

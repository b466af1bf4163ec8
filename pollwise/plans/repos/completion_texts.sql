-- Generated text of every reply, stripped; NULL when unusable.
WITH texts AS (
    SELECT reply_id, repo_name, requested_at,
        CASE WHEN coalesce(http_status = 200, false) AND json_valid(body) THEN
             CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                  THEN regexp_replace(json_extract_string(body, '$.choices[0].message.content'),
                                      '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END END AS content
    FROM summary_replies
)
SELECT reply_id, repo_name, timezone('UTC', requested_at) AS requested_at, content, content IS NOT NULL AS ok FROM texts

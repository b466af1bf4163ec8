-- Next ai_summary of every stored repository after successful replies.
WITH texts AS (
    SELECT reply_id, repo_name, requested_at,
        CASE WHEN coalesce(http_status = 200, false) AND json_valid(body) THEN
             CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                  THEN regexp_replace(json_extract_string(body, '$.choices[0].message.content'),
                                      '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END END AS content
    FROM summary_replies
), newest_text AS (
    SELECT lower(repo_name) AS k, arg_max(content, (requested_at, reply_id)) AS content
    FROM texts WHERE content IS NOT NULL GROUP BY 1
)
SELECT r.name, CASE WHEN t.k IS NOT NULL THEN t.content ELSE r.ai_summary END AS ai_summary
FROM repositories r LEFT JOIN newest_text t ON t.k = lower(r.name)

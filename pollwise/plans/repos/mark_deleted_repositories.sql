-- Next delete_time of every stored repository after landed deletion marks.
WITH marks AS (
    SELECT lower(repo_name) AS k, CAST(floor(epoch_us(max(fetched_at)) / 1000000) AS BIGINT) AS deleted_at
    FROM repo_payloads
    WHERE kind = 'repo' AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_exists(body, '$.message') ELSE false END
    GROUP BY 1
)
SELECT r.name, coalesce(m.deleted_at, r.delete_time) AS delete_time
FROM repositories r LEFT JOIN marks m ON m.k = lower(r.name)

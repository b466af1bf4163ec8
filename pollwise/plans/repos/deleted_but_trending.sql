-- Soft-deleted repositories listed on a board after their deletion day.
SELECT r.name, r.delete_time, count(DISTINCT d.date) AS listed_after, max(d.date) AS last_listed
FROM repositories r
JOIN daily_ranks d ON lower(d.repository_name) = lower(r.name)
WHERE r.delete_time IS NOT NULL AND d.date > CAST(timezone('UTC', to_timestamp(r.delete_time)) AS DATE)
GROUP BY r.name, r.delete_time

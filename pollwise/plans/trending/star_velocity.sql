-- Stars gained per day between consecutive listed days of each repository.
WITH d AS (
    SELECT lower(repository_name) AS repository_key, date, CAST(max(repo_star) AS BIGINT) AS repo_star
    FROM daily_ranks GROUP BY 1, 2
), l AS (
    SELECT *, lag(date) OVER w AS prev_date, lag(repo_star) OVER w AS prev_star
    FROM d WINDOW w AS (PARTITION BY repository_key ORDER BY date)
)
SELECT repository_key, date, repo_star, prev_date,
       CASE WHEN prev_date IS NOT NULL THEN repo_star - prev_star END AS stars_gained,
       CASE WHEN prev_date IS NOT NULL THEN (repo_star - prev_star) / (date - prev_date) END AS per_day
FROM l

-- Lifetime trending statistics per repository from the whole rank history.
SELECT arg_min(repository_name, (date, spoken_language, language, sort_index)) AS repository_name,
       min(date) AS first_in_trending, max(date) AS last_in_trending, min(sort_index) AS top_in_trending,
       count(DISTINCT date) AS in_trending_time,
       arg_max(repo_star, (date, spoken_language, language, sort_index)) AS repo_star
FROM daily_ranks GROUP BY lower(repository_name)

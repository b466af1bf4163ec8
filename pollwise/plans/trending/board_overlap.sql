-- Repositories listed on two or more boards on the same day.
SELECT date, lower(repository_name) AS repository_key, count(DISTINCT (spoken_language, language)) AS boards,
       min(sort_index) AS best_rank
FROM daily_ranks GROUP BY 1, 2 HAVING count(DISTINCT (spoken_language, language)) >= 2

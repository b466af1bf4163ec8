-- Runs of consecutive listed days per repository.
WITH names AS (
    SELECT lower(repository_name) AS k, arg_min(repository_name, (date, spoken_language, language, sort_index)) AS repository_name
    FROM daily_ranks GROUP BY 1
), days AS (SELECT DISTINCT lower(repository_name) AS k, date FROM daily_ranks),
islands AS (SELECT k, date, date - CAST(row_number() OVER (PARTITION BY k ORDER BY date) AS INTEGER) AS grp FROM days)
SELECT n.repository_name, min(date) AS streak_start, max(date) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM islands i JOIN names n USING (k) GROUP BY n.repository_name, i.k, grp

-- Per board and day: ranks, names new to the board and names new to all boards.
WITH names AS (SELECT DISTINCT spoken_language, language, date, lower(repository_name) AS k FROM daily_ranks),
bf AS (SELECT spoken_language, language, k, min(date) AS f FROM names GROUP BY 1, 2, 3),
af AS (SELECT k, min(date) AS f FROM names GROUP BY 1),
counts AS (
    SELECT n.spoken_language, n.language, n.date,
           count(*) FILTER (WHERE bf.f = n.date) AS new_to_board, count(*) FILTER (WHERE af.f = n.date) AS new_overall
    FROM names n JOIN bf USING (spoken_language, language, k) JOIN af USING (k)
    GROUP BY 1, 2, 3
), ranked AS (SELECT spoken_language, language, date, count(*) AS ranked FROM daily_ranks GROUP BY 1, 2, 3)
SELECT r.spoken_language, r.language, r.date, r.ranked, c.new_to_board, c.new_overall
FROM ranked r JOIN counts c USING (spoken_language, language, date)

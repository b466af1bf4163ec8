-- Day-over-day rank change per repository and board.
WITH best AS (
    SELECT spoken_language, language, lower(repository_name) AS k, date, min(sort_index) AS prev_sort_index
    FROM daily_ranks GROUP BY 1, 2, 3, 4
)
SELECT d.spoken_language, d.language, d.date, d.sort_index, d.repository_name, b.prev_sort_index,
       b.prev_sort_index - d.sort_index AS rank_change
FROM daily_ranks d LEFT JOIN best b
  ON b.spoken_language = d.spoken_language AND b.language = d.language AND b.k = lower(d.repository_name)
 AND b.date = d.date - 1

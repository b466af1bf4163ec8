-- Repositories with a generated summary per month of first trending.
SELECT CAST(date_trunc('month', first_in_trending) AS DATE) AS month, count(*) AS repositories,
       count(*) FILTER (WHERE coalesce(ai_summary, '') <> '') AS with_summary,
       count(*) FILTER (WHERE coalesce(ai_summary, '') <> '') / count(*) AS share
FROM repositories WHERE first_in_trending IS NOT NULL GROUP BY 1

-- Daily share of unfiltered-board listings by displayed language.
WITH l AS (
    SELECT d.date, CASE WHEN coalesce(r.language, '') = '' THEN 'unknown' ELSE r.language END AS language
    FROM daily_ranks d LEFT JOIN repositories r ON lower(r.name) = lower(d.repository_name)
    WHERE d.language = 'any'
), c AS (SELECT date, language, count(*) AS cards FROM l GROUP BY 1, 2)
SELECT date, language, cards, cards / sum(cards) OVER (PARTITION BY date) AS share FROM c

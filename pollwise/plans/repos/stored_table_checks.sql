-- Violation counts of the stored tables' keys, required fields and lengths.
SELECT 'repositories' AS table_name, 'missing_key' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM repositories
UNION ALL
SELECT 'repositories', 'duplicate_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT lower(name) AS k, count(*) AS n FROM repositories WHERE name IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'repositories', 'too_long', count(*) FILTER (WHERE length(name) > 200 OR length(language) > 100 OR length(license) > 100
                                                      OR length(about) > 1000 OR length(about_link) > 255) FROM repositories
UNION ALL
SELECT 'daily_ranks', 'missing_key', count(*) FILTER (WHERE spoken_language IS NULL OR language IS NULL OR date IS NULL OR sort_index IS NULL) FROM daily_ranks
UNION ALL
SELECT 'daily_ranks', 'duplicate_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM daily_ranks
      WHERE spoken_language IS NOT NULL AND language IS NOT NULL AND date IS NOT NULL AND sort_index IS NOT NULL
      GROUP BY spoken_language, language, date, sort_index)
UNION ALL
SELECT 'daily_ranks', 'too_long', count(*) FILTER (WHERE length(repository_name) > 200 OR length(spoken_language) > 100 OR length(language) > 100) FROM daily_ranks

-- Metadata and README addresses for every repository due for refresh.
SELECT name, 'https://api.example.test/repos/' || name AS repo_url,
       'https://api.example.test/repos/' || name || '/readme' AS readme_url
FROM repositories
WHERE ai_summary IS NULL OR last_flush_time IS NULL
   OR (last_flush_time < 1798761600 - 1728000 AND last_in_trending = DATE '2027-01-01')

-- Stored repositories due for a detail refresh at 2027-01-01 00:00 UTC.
SELECT name FROM repositories
WHERE ai_summary IS NULL OR last_flush_time IS NULL
   OR (last_flush_time < 1798761600 - 1728000 AND last_in_trending = DATE '2027-01-01')

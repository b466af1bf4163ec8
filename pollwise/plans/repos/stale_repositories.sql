-- Live repositories never refreshed or refreshed over 20 days before 2027-01-01 00:00 UTC.
SELECT name, CAST(floor((1798761600 - last_flush_time) / 86400) AS INTEGER) AS age_days, last_in_trending
FROM repositories
WHERE delete_time IS NULL
  AND (last_flush_time IS NULL OR floor((1798761600 - last_flush_time) / 86400) > 20)

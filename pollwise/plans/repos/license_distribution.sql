-- Repositories and soft-deleted repositories per licence.
SELECT license, count(*) AS repositories, count(delete_time) AS deleted FROM repositories GROUP BY license

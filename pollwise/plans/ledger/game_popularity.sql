-- Top 100 games by recorded minutes, with accounts that gained time.
WITH g AS (
    SELECT appid, CAST(coalesce(sum(playtime), 0) AS BIGINT) AS minutes,
           count(DISTINCT CASE WHEN playtime > 0 THEN account_id END) AS accounts
    FROM play_ledger GROUP BY appid
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY minutes DESC, appid COLLATE C ASC) AS INTEGER) AS rank, appid, minutes, accounts
    FROM g
)
SELECT rank, appid, minutes, accounts FROM r WHERE rank <= 100

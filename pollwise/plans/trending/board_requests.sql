-- Address to fetch for every board seen in the stored ranks or landed pages.
WITH boards AS (
    SELECT spoken_language, language FROM daily_ranks
    UNION
    SELECT spoken_language, board_language FROM board_pages
), b AS (SELECT * FROM boards WHERE spoken_language IS NOT NULL AND language IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY spoken_language COLLATE C, language COLLATE C) AS INTEGER) AS board_seq,
       spoken_language, language,
       CASE WHEN language = 'any' THEN 'https://trending.example.test/trending'
            ELSE 'https://trending.example.test/trending/' || language END
       || CASE WHEN spoken_language = 'any' THEN '' ELSE '?spoken_language_code=' || spoken_language END AS url
FROM b

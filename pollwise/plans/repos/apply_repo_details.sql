-- Stored repositories with each name's newest usable detail update applied.
WITH rows AS (
    SELECT payload_id, kind, repo_name, fetched_at, http_status, body, lower(repo_name) AS k,
           coalesce(http_status = 200, false) AS status_ok,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj
    FROM repo_payloads WHERE kind IN ('repo', 'readme')
), fields AS (
    SELECT *,
        CASE WHEN obj THEN json_exists(body, '$.message') ELSE false END AS has_message,
        CASE WHEN obj AND kind = 'repo' AND json_type(body, '$.pushed_at') = 'VARCHAR' THEN json_extract_string(body, '$.pushed_at') END AS pushed,
        CASE WHEN obj AND kind = 'repo' AND json_type(body, '$.created_at') = 'VARCHAR' THEN json_extract_string(body, '$.created_at') END AS created,
        CASE WHEN obj AND kind = 'readme' AND json_type(body, '$.content') = 'VARCHAR' THEN json_extract_string(body, '$.content') END AS content
    FROM rows
), decoded AS (
    SELECT *,
        CASE WHEN regexp_full_match(regexp_replace(content, '\s', '', 'g'), '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
             THEN try(decode(from_base64(regexp_replace(content, '\s', '', 'g')))) END AS readme
    FROM fields
), paired AS (
    SELECT *, lead(kind) OVER w AS next_kind, lead(status_ok) OVER w AS next_ok,
           lead(content IS NOT NULL) OVER w AS next_has_content, lead(readme) OVER w AS next_readme
    FROM decoded WINDOW w AS (PARTITION BY k ORDER BY fetched_at, payload_id)
), judged AS (
    SELECT *,
        CASE WHEN has_message THEN 'message'
             WHEN NOT status_ok THEN 'status'
             WHEN NOT obj THEN 'bad_json'
             WHEN NOT coalesce(regexp_full_match(pushed, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                           AND regexp_full_match(created, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z'), false) THEN 'bad_time'
             WHEN next_kind IS DISTINCT FROM 'readme' OR NOT next_ok OR NOT next_has_content THEN 'no_readme'
             WHEN next_readme IS NULL THEN 'bad_readme'
        END AS reason
    FROM paired WHERE kind = 'repo'
), updates AS (
    SELECT payload_id, repo_name AS name, timezone('UTC', fetched_at) AS fetched_at,
           TRY_CAST(json_extract_string(body, '$.forks_count') AS BIGINT) AS fork_num,
           TRY_CAST(json_extract_string(body, '$.stargazers_count') AS BIGINT) AS star_num,
           json_extract_string(body, '$.license.name') AS license,
           CAST(epoch(CAST(pushed AS TIMESTAMPTZ)) AS BIGINT) AS last_updated,
           CAST(epoch(CAST(created AS TIMESTAMPTZ)) AS BIGINT) AS created_at,
           next_readme AS readme,
           json_extract_string(body, '$.description') AS about,
           json_extract_string(body, '$.homepage') AS about_link,
           CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS last_flush_time
    FROM judged WHERE reason IS NULL
), newest AS (
    SELECT lower(name) AS k, arg_max(u, (fetched_at, payload_id)) AS u FROM updates u GROUP BY 1
)
SELECT r.name, r.language,
       CASE WHEN n.k IS NOT NULL THEN CAST(n.u.fork_num AS INTEGER) ELSE r.fork_num END AS fork_num,
       CASE WHEN n.k IS NOT NULL THEN CAST(n.u.star_num AS INTEGER) ELSE r.star_num END AS star_num,
       CASE WHEN n.k IS NOT NULL THEN n.u.license ELSE r.license END AS license,
       CASE WHEN n.k IS NOT NULL THEN n.u.last_updated ELSE r.last_updated END AS last_updated,
       CASE WHEN n.k IS NOT NULL THEN n.u.created_at ELSE r.created_at END AS created_at,
       CASE WHEN n.k IS NOT NULL THEN n.u.readme ELSE r.readme END AS readme,
       CASE WHEN n.k IS NOT NULL THEN n.u.about ELSE r.about END AS about,
       CASE WHEN n.k IS NOT NULL THEN n.u.about_link ELSE r.about_link END AS about_link,
       r.ai_summary,
       CASE WHEN n.k IS NOT NULL THEN n.u.last_flush_time ELSE r.last_flush_time END AS last_flush_time,
       r.delete_time, r.first_in_trending, r.top_in_trending, r.last_in_trending, r.in_trending_time
FROM repositories r LEFT JOIN newest n ON n.k = lower(r.name)

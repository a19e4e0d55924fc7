-- Fork edges: stored edges first, then landed fork elements in (run, response, position) order;
-- names keep their first write, the other attributes their last.
WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'forks')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
elements AS (
  SELECT id, run_id, owner, repo, fetched_at_utc, i AS pos, json_extract(body, '$[' || i || ']') AS el
  FROM (SELECT * FROM counted WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') = 'ARRAY'), range(CAST(json_array_length(body) AS BIGINT)) AS t(i)),
landed AS (
  SELECT owner, repo, CASE WHEN json_type(el, '$.full_name') = 'VARCHAR' THEN json_extract_string(el, '$.full_name') END AS fork_full_name, CASE WHEN json_type(el, '$.owner.login') = 'VARCHAR' THEN json_extract_string(el, '$.owner.login') END AS fork_owner,
         CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS fork_repo, TRY_CAST(CASE WHEN json_type(el, '$.created_at') = 'VARCHAR' THEN json_extract_string(el, '$.created_at') END AS TIMESTAMPTZ) AS fork_created_at, CASE WHEN json_type(el, '$.default_branch') = 'VARCHAR' THEN json_extract_string(el, '$.default_branch') END AS default_branch,
         CASE WHEN json_type(el, '$.html_url') = 'VARCHAR' THEN json_extract_string(el, '$.html_url') END AS html_url, TRY_CAST(CASE WHEN json_type(el, '$.pushed_at') = 'VARCHAR' THEN json_extract_string(el, '$.pushed_at') END AS TIMESTAMPTZ) AS pushed_at, CASE WHEN json_type(el, '$.stargazers_count') IS NULL OR json_type(el, '$.stargazers_count') = 'NULL' THEN 0 WHEN json_type(el, '$.stargazers_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.stargazers_count') AS BIGINT) WHEN json_type(el, '$.stargazers_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.stargazers_count'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.stargazers_count') AS BIGINT) END AS stargazers_count,
         fetched_at_utc AS collected_at_utc, 1 AS tier, run_id, id, pos
  FROM elements WHERE json_type(el) = 'OBJECT'),
writes AS (
  SELECT * FROM landed
  WHERE fork_full_name IS NOT NULL AND fork_owner IS NOT NULL AND fork_repo IS NOT NULL AND stargazers_count IS NOT NULL
  UNION ALL
  SELECT r.owner, r.repo, f.fork_full_name, f.fork_owner, f.fork_repo, f.fork_created_at, f.default_branch, f.html_url,
         f.pushed_at, f.stargazers_count, f.collected_at_utc, 0, 0, 0, 0
  FROM repository_forks f JOIN repositories r ON r.id = f.repository_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY owner, repo, fork_full_name ORDER BY tier, run_id, id, pos) AS first_rn,
            row_number() OVER (PARTITION BY owner, repo, fork_full_name ORDER BY tier DESC, run_id DESC, id DESC, pos DESC) AS last_rn
  FROM writes)
SELECT l.owner, l.repo, l.fork_full_name, f.fork_owner, f.fork_repo, l.fork_created_at, l.default_branch, l.html_url,
       l.pushed_at, l.stargazers_count, l.collected_at_utc
FROM (SELECT * FROM ranked WHERE last_rn = 1) l
JOIN (SELECT * FROM ranked WHERE first_rn = 1) f
  ON f.owner = l.owner AND f.repo IS NOT DISTINCT FROM l.repo AND f.fork_full_name = l.fork_full_name

-- Every element (and repo response) the normalisers cannot read, with the failed field.
WITH c_views AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'views')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
e_views AS (
  SELECT id, run_id, 'views' AS endpoint, i AS pos, json_extract(body, '$.views[' || i || ']') AS el
  FROM (SELECT * FROM c_views WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') = 'OBJECT' AND json_type(body, '$.views') = 'ARRAY'), range(CAST(json_array_length(body, '$.views') AS BIGINT)) AS t(i)),
c_clones AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'clones')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
e_clones AS (
  SELECT id, run_id, 'clones' AS endpoint, i AS pos, json_extract(body, '$.clones[' || i || ']') AS el
  FROM (SELECT * FROM c_clones WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') = 'OBJECT' AND json_type(body, '$.clones') = 'ARRAY'), range(CAST(json_array_length(body, '$.clones') AS BIGINT)) AS t(i)),
c_popular_paths AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'popular_paths')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
e_popular_paths AS (
  SELECT id, run_id, 'popular_paths' AS endpoint, i AS pos, json_extract(body, '$[' || i || ']') AS el
  FROM (SELECT * FROM c_popular_paths WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') = 'ARRAY'), range(CAST(json_array_length(body) AS BIGINT)) AS t(i)),
c_popular_referrers AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'popular_referrers')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
e_popular_referrers AS (
  SELECT id, run_id, 'popular_referrers' AS endpoint, i AS pos, json_extract(body, '$[' || i || ']') AS el
  FROM (SELECT * FROM c_popular_referrers WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') = 'ARRAY'), range(CAST(json_array_length(body) AS BIGINT)) AS t(i)),
c_forks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'forks')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
e_forks AS (
  SELECT id, run_id, 'forks' AS endpoint, i AS pos, json_extract(body, '$[' || i || ']') AS el
  FROM (SELECT * FROM c_forks WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') = 'ARRAY'), range(CAST(json_array_length(body) AS BIGINT)) AS t(i)),
c_repo AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'repo')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
rejects AS (
  SELECT id, pos, endpoint, run_id, CASE WHEN (CASE WHEN regexp_full_match(substr(json_extract_string(el, '$.timestamp'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(json_extract_string(el, '$.timestamp'), 1, 10) AS DATE) END) IS NULL THEN 'unreadable timestamp' WHEN (CASE WHEN json_type(el, '$.count') IS NULL OR json_type(el, '$.count') = 'NULL' THEN 0 WHEN json_type(el, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) WHEN json_type(el, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.count'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) END) IS NULL THEN 'unreadable count' WHEN (CASE WHEN json_type(el, '$.uniques') IS NULL OR json_type(el, '$.uniques') = 'NULL' THEN 0 WHEN json_type(el, '$.uniques') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) WHEN json_type(el, '$.uniques') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.uniques'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) END) IS NULL THEN 'unreadable uniques' END AS reason FROM e_views
  WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.timestamp') = 'VARCHAR'
  UNION ALL
  SELECT id, pos, endpoint, run_id, CASE WHEN (CASE WHEN regexp_full_match(substr(json_extract_string(el, '$.timestamp'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(json_extract_string(el, '$.timestamp'), 1, 10) AS DATE) END) IS NULL THEN 'unreadable timestamp' WHEN (CASE WHEN json_type(el, '$.count') IS NULL OR json_type(el, '$.count') = 'NULL' THEN 0 WHEN json_type(el, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) WHEN json_type(el, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.count'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) END) IS NULL THEN 'unreadable count' WHEN (CASE WHEN json_type(el, '$.uniques') IS NULL OR json_type(el, '$.uniques') = 'NULL' THEN 0 WHEN json_type(el, '$.uniques') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) WHEN json_type(el, '$.uniques') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.uniques'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) END) IS NULL THEN 'unreadable uniques' END FROM e_clones
  WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.timestamp') = 'VARCHAR'
  UNION ALL
  SELECT id, pos, endpoint, run_id, CASE WHEN (CASE WHEN json_type(el, '$.count') IS NULL OR json_type(el, '$.count') = 'NULL' THEN 0 WHEN json_type(el, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) WHEN json_type(el, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.count'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) END) IS NULL THEN 'unreadable count' WHEN (CASE WHEN json_type(el, '$.uniques') IS NULL OR json_type(el, '$.uniques') = 'NULL' THEN 0 WHEN json_type(el, '$.uniques') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) WHEN json_type(el, '$.uniques') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.uniques'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) END) IS NULL THEN 'unreadable uniques' END FROM e_popular_paths
  WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.path') = 'VARCHAR'
  UNION ALL
  SELECT id, pos, endpoint, run_id, CASE WHEN (CASE WHEN json_type(el, '$.count') IS NULL OR json_type(el, '$.count') = 'NULL' THEN 0 WHEN json_type(el, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) WHEN json_type(el, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.count'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) END) IS NULL THEN 'unreadable count' WHEN (CASE WHEN json_type(el, '$.uniques') IS NULL OR json_type(el, '$.uniques') = 'NULL' THEN 0 WHEN json_type(el, '$.uniques') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) WHEN json_type(el, '$.uniques') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.uniques'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) END) IS NULL THEN 'unreadable uniques' END FROM e_popular_referrers
  WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.referrer') = 'VARCHAR'
  UNION ALL
  SELECT id, pos, endpoint, run_id, CASE WHEN json_type(el, '$.full_name') IS DISTINCT FROM 'VARCHAR' THEN 'missing full_name' WHEN json_type(el, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'missing name' WHEN json_type(el, '$.owner.login') IS DISTINCT FROM 'VARCHAR' THEN 'missing owner.login' WHEN (CASE WHEN json_type(el, '$.stargazers_count') IS NULL OR json_type(el, '$.stargazers_count') = 'NULL' THEN 0 WHEN json_type(el, '$.stargazers_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.stargazers_count') AS BIGINT) WHEN json_type(el, '$.stargazers_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.stargazers_count'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.stargazers_count') AS BIGINT) END) IS NULL THEN 'unreadable stargazers_count' END FROM e_forks WHERE json_type(el) = 'OBJECT'
  UNION ALL
  SELECT id, -1, 'repo', run_id, CASE WHEN (CASE WHEN json_type(body, '$.stargazers_count') IS NULL OR json_type(body, '$.stargazers_count') = 'NULL' THEN 0 WHEN json_type(body, '$.stargazers_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.stargazers_count') AS BIGINT) WHEN json_type(body, '$.stargazers_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.stargazers_count'), '[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.stargazers_count') AS BIGINT) END) IS NULL THEN 'unreadable stargazers_count' WHEN (CASE WHEN json_type(body, '$.watchers_count') IS NULL OR json_type(body, '$.watchers_count') = 'NULL' THEN 0 WHEN json_type(body, '$.watchers_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.watchers_count') AS BIGINT) WHEN json_type(body, '$.watchers_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.watchers_count'), '[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.watchers_count') AS BIGINT) END) IS NULL THEN 'unreadable watchers_count' WHEN (CASE WHEN json_type(body, '$.subscribers_count') IS NULL OR json_type(body, '$.subscribers_count') = 'NULL' THEN 0 WHEN json_type(body, '$.subscribers_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.subscribers_count') AS BIGINT) WHEN json_type(body, '$.subscribers_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.subscribers_count'), '[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.subscribers_count') AS BIGINT) END) IS NULL THEN 'unreadable subscribers_count' WHEN (CASE WHEN json_type(body, '$.open_issues_count') IS NULL OR json_type(body, '$.open_issues_count') = 'NULL' THEN 0 WHEN json_type(body, '$.open_issues_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.open_issues_count') AS BIGINT) WHEN json_type(body, '$.open_issues_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.open_issues_count'), '[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.open_issues_count') AS BIGINT) END) IS NULL THEN 'unreadable open_issues_count' END FROM c_repo WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') = 'OBJECT')
SELECT id, CAST(pos AS INTEGER) AS pos, endpoint, run_id, reason FROM rejects WHERE reason IS NOT NULL

-- Daily counters from successful repo responses whose body is a JSON object.
WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'repo')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
objects AS (SELECT id, run_id, owner, repo, fetched_at_utc, body AS el FROM counted
            WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
typed AS (
  SELECT id, run_id, owner, repo, CAST(fetched_at_utc AT TIME ZONE 'UTC' AS DATE) AS snapshot_date_utc,
         CASE WHEN json_type(el, '$.stargazers_count') IS NULL OR json_type(el, '$.stargazers_count') = 'NULL' THEN 0
            WHEN json_type(el, '$.stargazers_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.stargazers_count') AS BIGINT)
            WHEN json_type(el, '$.stargazers_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.stargazers_count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.stargazers_count') AS BIGINT) END AS stargazers_count,
         CASE WHEN json_type(el, '$.watchers_count') IS NULL OR json_type(el, '$.watchers_count') = 'NULL' THEN 0
            WHEN json_type(el, '$.watchers_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.watchers_count') AS BIGINT)
            WHEN json_type(el, '$.watchers_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.watchers_count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.watchers_count') AS BIGINT) END AS watchers_count,
         CASE WHEN json_type(el, '$.subscribers_count') IS NULL OR json_type(el, '$.subscribers_count') = 'NULL' THEN 0
            WHEN json_type(el, '$.subscribers_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.subscribers_count') AS BIGINT)
            WHEN json_type(el, '$.subscribers_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.subscribers_count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.subscribers_count') AS BIGINT) END AS subscribers_count,
         CASE WHEN (CASE WHEN json_type(el, '$.forks_count') IS NULL OR json_type(el, '$.forks_count') = 'NULL' THEN 0
            WHEN json_type(el, '$.forks_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.forks_count') AS BIGINT)
            WHEN json_type(el, '$.forks_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.forks_count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.forks_count') AS BIGINT) END) > 0 THEN (CASE WHEN json_type(el, '$.forks_count') IS NULL OR json_type(el, '$.forks_count') = 'NULL' THEN 0
            WHEN json_type(el, '$.forks_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.forks_count') AS BIGINT)
            WHEN json_type(el, '$.forks_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.forks_count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.forks_count') AS BIGINT) END) ELSE coalesce((CASE WHEN json_type(el, '$.forks') IS NULL OR json_type(el, '$.forks') = 'NULL' THEN 0
            WHEN json_type(el, '$.forks') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.forks') AS BIGINT)
            WHEN json_type(el, '$.forks') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.forks'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.forks') AS BIGINT) END), 0) END AS forks_count,
         CASE WHEN json_type(el, '$.open_issues_count') IS NULL OR json_type(el, '$.open_issues_count') = 'NULL' THEN 0
            WHEN json_type(el, '$.open_issues_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.open_issues_count') AS BIGINT)
            WHEN json_type(el, '$.open_issues_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.open_issues_count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.open_issues_count') AS BIGINT) END AS open_issues_count
  FROM objects)
SELECT * FROM typed WHERE stargazers_count IS NOT NULL AND watchers_count IS NOT NULL
  AND subscribers_count IS NOT NULL AND open_issues_count IS NOT NULL

-- Stored and landed path and referrer snapshots merged: the highest (run, stored-before-landed,
-- response id, position) wins per kind, repository, date and subject.
WITH np AS (WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'popular_paths')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
elements AS (
  SELECT id, run_id, owner, repo, fetched_at_utc, i AS pos, json_extract(body, '$[' || i || ']') AS el
  FROM counted, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
typed AS (
  SELECT id, run_id, owner, repo, CAST(pos AS INTEGER) AS pos,
         CAST(fetched_at_utc AT TIME ZONE 'UTC' AS DATE) AS snapshot_date_utc,
         json_extract_string(el, '$.path') AS path, CASE WHEN json_type(el, '$.title') = 'VARCHAR' THEN json_extract_string(el, '$.title') END AS title,
         CASE WHEN json_type(el, '$.count') IS NULL OR json_type(el, '$.count') = 'NULL' THEN 0
            WHEN json_type(el, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT)
            WHEN json_type(el, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) END AS count,
         CASE WHEN json_type(el, '$.uniques') IS NULL OR json_type(el, '$.uniques') = 'NULL' THEN 0
            WHEN json_type(el, '$.uniques') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT)
            WHEN json_type(el, '$.uniques') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.uniques'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) END AS uniques
  FROM elements WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.path') = 'VARCHAR')
SELECT * FROM typed WHERE count IS NOT NULL AND uniques IS NOT NULL),
nr AS (WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'popular_referrers')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
elements AS (
  SELECT id, run_id, owner, repo, fetched_at_utc, i AS pos, json_extract(body, '$[' || i || ']') AS el
  FROM counted, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
typed AS (
  SELECT id, run_id, owner, repo, CAST(pos AS INTEGER) AS pos,
         CAST(fetched_at_utc AT TIME ZONE 'UTC' AS DATE) AS snapshot_date_utc,
         json_extract_string(el, '$.referrer') AS referrer, 
         CASE WHEN json_type(el, '$.count') IS NULL OR json_type(el, '$.count') = 'NULL' THEN 0
            WHEN json_type(el, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT)
            WHEN json_type(el, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) END AS count,
         CASE WHEN json_type(el, '$.uniques') IS NULL OR json_type(el, '$.uniques') = 'NULL' THEN 0
            WHEN json_type(el, '$.uniques') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT)
            WHEN json_type(el, '$.uniques') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.uniques'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) END AS uniques
  FROM elements WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.referrer') = 'VARCHAR')
SELECT * FROM typed WHERE count IS NOT NULL AND uniques IS NOT NULL),
writes AS (
  SELECT 'path' AS kind, owner, repo, snapshot_date_utc, path AS subject, title, count, uniques,
         run_id AS source_run_id, run_id, 1 AS tier, id, pos FROM np
  UNION ALL
  SELECT 'referrer', owner, repo, snapshot_date_utc, referrer, NULL, count, uniques, run_id, run_id, 1, id, pos FROM nr
  UNION ALL
  SELECT 'path', r.owner, r.repo, s.snapshot_date_utc, s.path, s.title, s.count, s.uniques, s.source_run_id,
         s.source_run_id, 0, 0, 0
  FROM popular_paths_snapshot s JOIN repositories r ON r.id = s.repository_id
  UNION ALL
  SELECT 'referrer', r.owner, r.repo, s.snapshot_date_utc, s.referrer, NULL, s.count, s.uniques, s.source_run_id,
         s.source_run_id, 0, 0, 0
  FROM popular_referrers_snapshot s JOIN repositories r ON r.id = s.repository_id)
SELECT kind, owner, repo, snapshot_date_utc, subject, title, count, uniques, source_run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, owner, repo, snapshot_date_utc, subject
                               ORDER BY run_id DESC, tier DESC, id DESC, pos DESC) AS rn FROM writes)
WHERE rn = 1

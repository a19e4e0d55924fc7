-- Each landed daily element labelled against the preceding element of its key, else the stored row.
WITH nv AS (WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'views')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
elements AS (
  SELECT id, run_id, owner, repo, i AS pos, json_extract(body, '$.views[' || i || ']') AS el
  FROM counted, range(CAST(json_array_length(body, '$.views') AS BIGINT)) AS t(i)
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.views') = 'ARRAY'),
typed AS (
  SELECT id, run_id, owner, repo, CAST(pos AS INTEGER) AS pos,
         CASE WHEN regexp_full_match(substr(json_extract_string(el, '$.timestamp'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(json_extract_string(el, '$.timestamp'), 1, 10) AS DATE) END AS day_utc,
         CASE WHEN json_type(el, '$.count') IS NULL OR json_type(el, '$.count') = 'NULL' THEN 0
            WHEN json_type(el, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT)
            WHEN json_type(el, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) END AS count,
         CASE WHEN json_type(el, '$.uniques') IS NULL OR json_type(el, '$.uniques') = 'NULL' THEN 0
            WHEN json_type(el, '$.uniques') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT)
            WHEN json_type(el, '$.uniques') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.uniques'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) END AS uniques
  FROM elements WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.timestamp') = 'VARCHAR')
SELECT * FROM typed WHERE day_utc IS NOT NULL AND count IS NOT NULL AND uniques IS NOT NULL),
nc AS (WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'clones')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
elements AS (
  SELECT id, run_id, owner, repo, i AS pos, json_extract(body, '$.clones[' || i || ']') AS el
  FROM counted, range(CAST(json_array_length(body, '$.clones') AS BIGINT)) AS t(i)
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.clones') = 'ARRAY'),
typed AS (
  SELECT id, run_id, owner, repo, CAST(pos AS INTEGER) AS pos,
         CASE WHEN regexp_full_match(substr(json_extract_string(el, '$.timestamp'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(json_extract_string(el, '$.timestamp'), 1, 10) AS DATE) END AS day_utc,
         CASE WHEN json_type(el, '$.count') IS NULL OR json_type(el, '$.count') = 'NULL' THEN 0
            WHEN json_type(el, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT)
            WHEN json_type(el, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.count'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.count') AS BIGINT) END AS count,
         CASE WHEN json_type(el, '$.uniques') IS NULL OR json_type(el, '$.uniques') = 'NULL' THEN 0
            WHEN json_type(el, '$.uniques') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT)
            WHEN json_type(el, '$.uniques') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.uniques'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(el, '$.uniques') AS BIGINT) END AS uniques
  FROM elements WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.timestamp') = 'VARCHAR')
SELECT * FROM typed WHERE day_utc IS NOT NULL AND count IS NOT NULL AND uniques IS NOT NULL),
landed AS (
  SELECT 'views' AS kind, owner, repo, day_utc, count, uniques, run_id AS source_run_id, run_id, 1 AS tier, id, pos FROM nv
  UNION ALL
  SELECT 'clones', owner, repo, day_utc, count, uniques, run_id, run_id, 1, id, pos FROM nc),
stored AS (
  SELECT 'views' AS kind, r.owner, r.repo, v.day_utc, v.count, v.uniques, v.source_run_id,
         v.source_run_id AS run_id, 0 AS tier, 0 AS id, 0 AS pos
  FROM traffic_views_daily v JOIN repositories r ON r.id = v.repository_id
  UNION ALL
  SELECT 'clones', r.owner, r.repo, c.day_utc, c.count, c.uniques, c.source_run_id, c.source_run_id, 0, 0, 0
  FROM traffic_clones_daily c JOIN repositories r ON r.id = c.repository_id),
ordered AS (
  SELECT l.*, lag(l.count) OVER w AS prev_count, lag(l.uniques) OVER w AS prev_uniques,
         lag(l.id) OVER w AS prev_id, s.count AS s_count, s.uniques AS s_uniques
  FROM landed l LEFT JOIN stored s USING (kind, owner, repo, day_utc)
  WINDOW w AS (PARTITION BY l.kind, l.owner, l.repo, l.day_utc ORDER BY l.run_id, l.id, l.pos))
SELECT kind, id, CAST(pos AS INTEGER) AS pos, owner, repo, day_utc,
  CASE WHEN (CASE WHEN prev_id IS NULL THEN s_count ELSE prev_count END) IS NULL THEN 'new'
       WHEN count <> CASE WHEN prev_id IS NULL THEN s_count ELSE prev_count END
         OR uniques <> CASE WHEN prev_id IS NULL THEN s_uniques ELSE prev_uniques END THEN 'restated'
       ELSE 'unchanged' END AS label
FROM ordered

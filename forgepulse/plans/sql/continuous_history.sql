-- The newest write per upstream repository, kind and day; names are read as they stood at the write's run.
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
         v.source_run_id AS run_id, 0 AS tier, r.id, 0 AS pos
  FROM traffic_views_daily v JOIN repositories r ON r.id = v.repository_id
  UNION ALL
  SELECT 'clones', r.owner, r.repo, c.day_utc, c.count, c.uniques, c.source_run_id, c.source_run_id, 0, r.id, 0
  FROM traffic_clones_daily c JOIN repositories r ON r.id = c.repository_id),
said AS (
  SELECT run_id, owner, repo, TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS upstream_id FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo ORDER BY id DESC) AS rn
    FROM landed_responses WHERE endpoint = 'repo')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299 AND json_valid(body)
    AND json_type(CASE WHEN json_valid(body) THEN body END, '$.id') IN ('BIGINT', 'UBIGINT')),
writes AS (SELECT * FROM landed UNION ALL SELECT * FROM stored),
names AS (
  SELECT w.owner, w.repo, w.run_id,
         coalesce((SELECT max_by(s.upstream_id, s.run_id) FROM said s WHERE s.owner = w.owner AND s.repo = w.repo AND s.run_id <= w.run_id),
                  (SELECT max(r.upstream_id) FROM repositories r WHERE r.owner = w.owner AND r.repo = w.repo),
                  (SELECT min_by(s.upstream_id, s.run_id) FROM said s WHERE s.owner = w.owner AND s.repo = w.repo)) AS upstream_id
  FROM (SELECT DISTINCT owner, repo, run_id FROM writes) w)
SELECT upstream_id, kind, day_utc, count, uniques, source_run_id, owner, repo FROM (
  SELECT w.*, n.upstream_id, row_number() OVER (PARTITION BY n.upstream_id, kind, day_utc
                                                ORDER BY w.run_id DESC, tier DESC, id DESC, pos DESC) AS rn
  FROM writes w JOIN names n ON n.owner = w.owner AND n.repo = w.repo AND n.run_id = w.run_id WHERE n.upstream_id IS NOT NULL)
WHERE rn = 1

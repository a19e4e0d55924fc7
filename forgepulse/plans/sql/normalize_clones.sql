-- Daily rows from successful clones responses: object elements with a string timestamp whose
-- first ten characters are a date and readable counters (missing or null counters are 0).
WITH counted AS (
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
SELECT * FROM typed WHERE day_utc IS NOT NULL AND count IS NOT NULL AND uniques IS NOT NULL

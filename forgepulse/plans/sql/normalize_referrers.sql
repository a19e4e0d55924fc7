-- Snapshot rows from successful popular_referrers responses (a JSON list), dated by the fetch day.
WITH counted AS (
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
SELECT * FROM typed WHERE count IS NOT NULL AND uniques IS NOT NULL

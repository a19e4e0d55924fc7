-- Each upstream repository's names over time, from successful repo responses and kept listing
-- objects that carry an integer id, a non-empty owner and a name, in (run, landed id, position) order.
WITH pages AS (SELECT DISTINCT id, run_id, owner, status_code, body, fetched_at_utc FROM landed_responses WHERE endpoint = 'discover_repos'),
failed AS (SELECT DISTINCT run_id FROM pages
           WHERE NOT coalesce(status_code BETWEEN 200 AND 299, false)
              OR coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') <> 'ARRAY'),
elements AS (
  SELECT p.run_id, p.owner, p.id AS page_id, p.fetched_at_utc, i AS pos, json_extract(p.body, '$[' || i || ']') AS el
  FROM (SELECT * FROM pages WHERE run_id NOT IN (SELECT run_id FROM failed)) p,
       range(CAST(CASE WHEN json_valid(p.body) THEN json_array_length(p.body) ELSE 0 END AS BIGINT)) AS t(i)),
kept AS (
  SELECT run_id, owner, page_id, pos, fetched_at_utc, el, json_extract_string(el, '$.name') AS repo,
         CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.id') AS BIGINT)
              WHEN json_type(el, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.id'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) END AS upstream_id
  FROM elements
  WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.owner.login') = 'VARCHAR'
    AND json_extract_string(el, '$.owner.login') = owner
    AND json_type(el, '$.name') = 'VARCHAR' AND length(json_extract_string(el, '$.name')) > 0),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, repo ORDER BY page_id DESC, pos DESC) AS rn
                        FROM kept) WHERE rn = 1),
counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'repo')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
objects AS (
  SELECT run_id, id, -1 AS pos, json(body) AS el FROM counted WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') = 'OBJECT'
  UNION ALL
  SELECT run_id, page_id, pos, el FROM last),
obs AS (
  SELECT run_id, id, pos, CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) WHEN json_type(el, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) END AS upstream_id, CASE WHEN json_type(el, '$.owner.login') = 'VARCHAR' AND length(json_extract_string(el, '$.owner.login')) > 0 THEN json_extract_string(el, '$.owner.login') END || '/' || CASE WHEN json_type(el, '$.name') = 'VARCHAR' AND length(json_extract_string(el, '$.name')) > 0 THEN json_extract_string(el, '$.name') END AS name
  FROM objects),
seq AS (
  SELECT *, lag(name) OVER (PARTITION BY upstream_id ORDER BY run_id, id, pos) AS prev,
         row_number() OVER (PARTITION BY upstream_id ORDER BY run_id, id, pos) AS first_rn,
         row_number() OVER (PARTITION BY upstream_id ORDER BY run_id DESC, id DESC, pos DESC) AS last_rn
  FROM obs WHERE upstream_id IS NOT NULL AND name IS NOT NULL)
SELECT upstream_id, max(name) FILTER (WHERE first_rn = 1) AS first_name, max(name) FILTER (WHERE last_rn = 1) AS last_name,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> name) AS renames,
       max(run_id) FILTER (WHERE last_rn = 1) AS last_run_id
FROM seq GROUP BY upstream_id

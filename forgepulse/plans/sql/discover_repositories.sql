-- The run owner's repositories from listing pages of runs whose listing succeeded; the last
-- object wins for a repeated name.
WITH pages AS (SELECT DISTINCT id, run_id, owner, status_code, body FROM landed_responses WHERE endpoint = 'discover_repos'),
failed AS (SELECT DISTINCT run_id FROM pages
           WHERE NOT coalesce(status_code BETWEEN 200 AND 299, false)
              OR coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') <> 'ARRAY'),
elements AS (
  SELECT p.run_id, p.owner, p.id AS page_id, i AS pos, json_extract(p.body, '$[' || i || ']') AS el
  FROM (SELECT * FROM pages WHERE run_id NOT IN (SELECT run_id FROM failed)) p,
       range(CAST(CASE WHEN json_valid(p.body) THEN json_array_length(p.body) ELSE 0 END AS BIGINT)) AS t(i)),
kept AS (
  SELECT run_id, owner, page_id, pos, json_extract_string(el, '$.name') AS repo,
         CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.id') AS BIGINT)
              WHEN json_type(el, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.id'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) END AS upstream_id
  FROM elements
  WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.owner.login') = 'VARCHAR'
    AND json_extract_string(el, '$.owner.login') = owner
    AND json_type(el, '$.name') = 'VARCHAR' AND length(json_extract_string(el, '$.name')) > 0)
SELECT run_id, owner, repo, upstream_id FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, repo ORDER BY page_id DESC, pos DESC) AS rn FROM kept)
WHERE rn = 1

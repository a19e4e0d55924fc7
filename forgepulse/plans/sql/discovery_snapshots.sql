-- Descriptive fields of each repository kept from the run owner's listing (last object per name).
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
                        FROM kept) WHERE rn = 1)
SELECT run_id, owner, repo, upstream_id, CASE WHEN json_type(el, '$.full_name') = 'VARCHAR' THEN json_extract_string(el, '$.full_name') END AS full_name,
       CASE json_type(el, '$.private') WHEN 'BOOLEAN' THEN CAST(json_extract_string(el, '$.private') AS BOOLEAN) WHEN 'VARCHAR' THEN length(json_extract_string(el, '$.private')) > 0 WHEN 'OBJECT' THEN json_extract(el, '$.private')::VARCHAR <> '{}' WHEN 'ARRAY' THEN json_array_length(el, '$.private') > 0 WHEN 'BIGINT' THEN CAST(json_extract_string(el, '$.private') AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(json_extract_string(el, '$.private') AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(json_extract_string(el, '$.private') AS DOUBLE) <> 0 ELSE false END AS private, CASE json_type(el, '$.fork') WHEN 'BOOLEAN' THEN CAST(json_extract_string(el, '$.fork') AS BOOLEAN) WHEN 'VARCHAR' THEN length(json_extract_string(el, '$.fork')) > 0 WHEN 'OBJECT' THEN json_extract(el, '$.fork')::VARCHAR <> '{}' WHEN 'ARRAY' THEN json_array_length(el, '$.fork') > 0 WHEN 'BIGINT' THEN CAST(json_extract_string(el, '$.fork') AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(json_extract_string(el, '$.fork') AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(json_extract_string(el, '$.fork') AS DOUBLE) <> 0 ELSE false END AS fork, CASE json_type(el, '$.archived') WHEN 'BOOLEAN' THEN CAST(json_extract_string(el, '$.archived') AS BOOLEAN) WHEN 'VARCHAR' THEN length(json_extract_string(el, '$.archived')) > 0 WHEN 'OBJECT' THEN json_extract(el, '$.archived')::VARCHAR <> '{}' WHEN 'ARRAY' THEN json_array_length(el, '$.archived') > 0 WHEN 'BIGINT' THEN CAST(json_extract_string(el, '$.archived') AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(json_extract_string(el, '$.archived') AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(json_extract_string(el, '$.archived') AS DOUBLE) <> 0 ELSE false END AS archived,
       CASE json_type(el, '$.disabled') WHEN 'BOOLEAN' THEN CAST(json_extract_string(el, '$.disabled') AS BOOLEAN) WHEN 'VARCHAR' THEN length(json_extract_string(el, '$.disabled')) > 0 WHEN 'OBJECT' THEN json_extract(el, '$.disabled')::VARCHAR <> '{}' WHEN 'ARRAY' THEN json_array_length(el, '$.disabled') > 0 WHEN 'BIGINT' THEN CAST(json_extract_string(el, '$.disabled') AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(json_extract_string(el, '$.disabled') AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(json_extract_string(el, '$.disabled') AS DOUBLE) <> 0 ELSE false END AS disabled, CASE WHEN json_type(el, '$.default_branch') = 'VARCHAR' THEN json_extract_string(el, '$.default_branch') END AS default_branch, CASE WHEN json_type(el, '$.html_url') = 'VARCHAR' THEN json_extract_string(el, '$.html_url') END AS html_url,
       CAST(TRY_CAST(CASE WHEN json_type(el, '$.pushed_at') = 'VARCHAR' THEN json_extract_string(el, '$.pushed_at') END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS pushed_at, CAST(TRY_CAST(CASE WHEN json_type(el, '$.updated_at') = 'VARCHAR' THEN json_extract_string(el, '$.updated_at') END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS upstream_updated_at,
       fetched_at_utc AS discovered_at_utc, CAST(el AS VARCHAR) AS raw_json
FROM last

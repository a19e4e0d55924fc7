-- Registered names against each owner's latest complete listing.
WITH pages AS (
  SELECT DISTINCT id, run_id, owner, status_code, body
  FROM (SELECT * FROM landed_responses UNION ALL SELECT * FROM catchup_responses) WHERE endpoint = 'discover_repos'),
failed AS (SELECT DISTINCT run_id FROM pages
           WHERE NOT coalesce(status_code BETWEEN 200 AND 299, false)
              OR coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') <> 'ARRAY'),
elements AS (
  SELECT p.run_id, p.owner, p.id AS page_id, i AS pos, json_extract(p.body, '$[' || i || ']') AS el
  FROM (SELECT * FROM pages WHERE run_id NOT IN (SELECT run_id FROM failed)) p,
       range(CAST(CASE WHEN json_valid(p.body) THEN json_array_length(p.body) ELSE 0 END AS BIGINT)) AS t(i)),
found AS (
  SELECT run_id, owner, json_extract_string(el, '$.name') AS repo,
         arg_max(TRY_CAST(json_extract_string(el, '$.id') AS BIGINT), page_id * 100000 + pos) AS id
  FROM elements
  WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.name') = 'VARCHAR' AND length(json_extract_string(el, '$.name')) > 0
    AND json_type(el, '$.owner.login') = 'VARCHAR' AND json_extract_string(el, '$.owner.login') = owner GROUP BY ALL),
listed AS (SELECT * FROM found f WHERE run_id = (SELECT max(run_id) FROM found g WHERE g.owner = f.owner)),
known AS (SELECT owner, repo, upstream_id AS id FROM repositories WHERE owner IN (SELECT owner FROM listed))
SELECT coalesce(l.owner, k.owner) AS owner, coalesce(l.repo, k.repo) AS repo, l.id AS listed_id, k.id AS registered_id,
       CASE WHEN l.repo IS NOT NULL AND k.repo IS NOT NULL THEN CASE WHEN l.id <> k.id THEN 'recreated' ELSE 'present' END
            WHEN k.repo IS NULL THEN CASE WHEN (l.owner, l.id) IN (SELECT (owner, id) FROM known WHERE id IS NOT NULL)
                                          THEN 'renamed_to' ELSE 'unregistered' END
            WHEN (k.owner, k.id) IN (SELECT (owner, id) FROM listed WHERE id IS NOT NULL) THEN 'renamed_from'
            ELSE 'missing' END AS state
FROM listed l FULL JOIN known k ON l.owner = k.owner AND l.repo = k.repo

-- Per run: expected requests (the worklist), landed ones, and those missing or unexpected.
WITH expected AS (WITH pages AS (SELECT DISTINCT id, run_id, owner, status_code, body FROM landed_responses WHERE endpoint = 'discover_repos'),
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
    AND json_type(el, '$.name') = 'VARCHAR' AND length(json_extract_string(el, '$.name')) > 0),
runs AS (SELECT DISTINCT run_id, owner FROM kept),
configured AS (
  SELECT r.run_id, r.owner, regexp_replace(t.raw_line, '^\s+|\s+$', '', 'g') AS repo, 0 AS src,
         CAST(t.line_no AS BIGINT) AS o1, 0 AS o2
  FROM runs r JOIN tracked_repo_lines t ON t.owner = r.owner),
candidates AS (
  SELECT * FROM configured WHERE length(repo) > 0 AND NOT starts_with(repo, '#')
  UNION ALL
  SELECT run_id, owner, repo, 1, page_id, pos FROM kept),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, repo ORDER BY src, o1, o2) AS rn FROM candidates)
  WHERE rn = 1),
names AS (
  SELECT run_id, owner, repo, CAST(row_number() OVER (PARTITION BY run_id ORDER BY src, o1, o2, repo) AS INTEGER) AS position
  FROM firsts)
SELECT run_id, owner, repo, position, endpoint
FROM names, (VALUES ('repo'), ('clones'), ('views'), ('popular_paths'), ('popular_referrers'), ('forks')) AS e(endpoint)),
e AS (SELECT DISTINCT run_id, repo, endpoint FROM expected),
l AS (SELECT DISTINCT run_id, repo, endpoint FROM landed_responses WHERE repo IS NOT NULL)
SELECT coalesce(e.run_id, l.run_id) AS run_id,
       count(e.run_id) AS expected, count(l.run_id) AS landed,
       count(*) FILTER (WHERE l.run_id IS NULL) AS missing,
       count(*) FILTER (WHERE e.run_id IS NULL) AS unexpected
FROM e FULL OUTER JOIN l ON e.run_id = l.run_id AND e.repo = l.repo AND e.endpoint = l.endpoint
GROUP BY 1

-- Renames matched by upstream id from the latest successful repo response naming a non-empty owner
-- and name; a pair that belongs to another repository is a conflict.
WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM landed_responses) WHERE endpoint = 'repo')
  WHERE rn = 1 AND status_code BETWEEN 200 AND 299),
obs AS (
  SELECT run_id, id, TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS upstream_id,
         json_extract_string(body, '$.owner.login') AS new_owner, json_extract_string(body, '$.name') AS new_repo
  FROM counted
  WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') = 'OBJECT' AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
    AND json_type(body, '$.owner.login') = 'VARCHAR' AND length(json_extract_string(body, '$.owner.login')) > 0
    AND json_type(body, '$.name') = 'VARCHAR' AND length(json_extract_string(body, '$.name')) > 0),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upstream_id ORDER BY run_id DESC, id DESC) AS rn FROM obs
                 WHERE upstream_id IS NOT NULL) WHERE rn = 1),
decided AS (
  SELECT r.id, r.owner, r.repo, l.new_owner, l.new_repo,
         CASE WHEN l.new_owner IS NULL OR (l.new_owner = r.owner AND l.new_repo = r.repo) THEN 'unchanged'
              WHEN EXISTS (SELECT 1 FROM repositories o WHERE o.owner = l.new_owner AND o.repo = l.new_repo AND o.id <> r.id)
                THEN 'conflict'
              ELSE 'renamed' END AS outcome
  FROM repositories r LEFT JOIN latest l ON l.upstream_id = r.upstream_id
  WHERE r.upstream_id IS NOT NULL)
SELECT id, owner, repo, CASE WHEN outcome = 'renamed' THEN new_owner ELSE owner END AS new_owner,
       CASE WHEN outcome = 'renamed' THEN new_repo ELSE repo END AS new_repo, outcome
FROM decided

-- Root ancestor, depth and descendant count over fork edges between registered repositories,
-- by walking every node's parent chain (the walk is bounded by the number of nodes).
WITH RECURSIVE reg AS (SELECT id, owner, repo, owner || '/' || repo AS full_name FROM repositories),
edges AS (
  SELECT c.id AS child, min(f.repository_id) AS parent
  FROM repository_forks f JOIN reg c ON c.full_name = f.fork_full_name
  WHERE f.repository_id IN (SELECT id FROM reg)
  GROUP BY c.id),
nodes AS (SELECT child AS id FROM edges UNION SELECT parent FROM edges),
walk(id, anc, steps) AS (
  SELECT id, id, 0 FROM nodes
  UNION ALL
  SELECT w.id, e.parent, w.steps + 1 FROM walk w JOIN edges e ON e.child = w.anc
  WHERE w.steps < (SELECT count(*) FROM nodes)),
roots AS (
  SELECT w.id, w.anc AS root_id, w.steps AS depth FROM walk w
  WHERE w.anc NOT IN (SELECT child FROM edges)),
below AS (SELECT anc AS id, count(DISTINCT id) AS descendants FROM walk WHERE id <> anc GROUP BY anc)
SELECT n.id, r.owner, r.repo, e.parent AS parent_id, roots.root_id, CAST(roots.depth AS INTEGER) AS depth,
       CAST(coalesce(b.descendants, 0) AS BIGINT) AS descendants
FROM nodes n JOIN reg r ON r.id = n.id
LEFT JOIN edges e ON e.child = n.id
LEFT JOIN roots ON roots.id = n.id
LEFT JOIN below b ON b.id = n.id

-- Referrers and paths on each table's latest date that the repository never had before.
WITH ref AS (
  SELECT repository_id, referrer AS subject, min(snapshot_date_utc) AS first_day, max(count) AS count,
         max(uniques) AS uniques
  FROM popular_referrers_snapshot GROUP BY ALL),
pth AS (
  SELECT repository_id, path AS subject, min(snapshot_date_utc) AS first_day, max(count) AS count,
         max(uniques) AS uniques
  FROM popular_paths_snapshot GROUP BY ALL),
both_kinds AS (
  SELECT repository_id, 'new_referrer' AS highlight_type, subject, count, uniques, first_day
  FROM ref WHERE first_day = (SELECT max(snapshot_date_utc) FROM popular_referrers_snapshot)
  UNION ALL
  SELECT repository_id, 'new_path', subject, count, uniques, first_day
  FROM pth WHERE first_day = (SELECT max(snapshot_date_utc) FROM popular_paths_snapshot))
SELECT r.owner, r.repo, b.highlight_type, b.subject, b.count, b.uniques, b.first_day AS snapshot_date_utc
FROM both_kinds b JOIN repositories r ON r.id = b.repository_id
ORDER BY snapshot_date_utc DESC, b.count DESC, b.uniques DESC, b.highlight_type, r.repo, r.owner, b.subject
LIMIT 25

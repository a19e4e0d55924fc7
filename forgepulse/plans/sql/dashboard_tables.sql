-- The first rows of six report tables for every repository.
WITH ref AS (
  SELECT repository_id, referrer AS subject, min(snapshot_date_utc) AS day, max(count) AS count, max(uniques) AS uniques,
         sum(count) AS total FROM popular_referrers_snapshot GROUP BY ALL),
pth AS (
  SELECT repository_id, path AS subject, min(snapshot_date_utc) AS day, max(count) AS count, max(uniques) AS uniques,
         sum(count) AS total FROM popular_paths_snapshot GROUP BY ALL),
rows_of AS (
  SELECT 'latest_paths' AS section, 40 AS k, repository_id, snapshot_date_utc AS day, path AS subject, count, uniques,
         uniques AS second, '' AS kind, NULL::BIGINT AS stars, NULL::BIGINT AS forks, NULL::BIGINT AS watchers, NULL::BIGINT AS issues
  FROM popular_paths_snapshot WHERE snapshot_date_utc = (SELECT max(snapshot_date_utc) FROM popular_paths_snapshot)
  UNION ALL
  SELECT 'path_timeline', 40, repository_id, snapshot_date_utc, path, count, uniques, uniques, '', NULL, NULL, NULL, NULL
  FROM popular_paths_snapshot
  UNION ALL
  SELECT 'metadata_timeline', 60, repository_id, snapshot_date_utc, NULL, NULL, NULL, NULL, '',
         stargazers_count, forks_count, watchers_count, open_issues_count FROM repository_metadata_snapshots
  UNION ALL
  SELECT 'referrer_first_seen', 40, repository_id, day, subject, count, uniques, total, '', NULL, NULL, NULL, NULL FROM ref
  UNION ALL
  SELECT 'path_first_seen', 40, repository_id, day, subject, count, uniques, total, '', NULL, NULL, NULL, NULL FROM pth
  UNION ALL
  SELECT 'propagation_highlights', 40, repository_id, day, subject, count, uniques, uniques, 'new_referrer', NULL, NULL, NULL, NULL
  FROM ref WHERE day = (SELECT max(snapshot_date_utc) FROM popular_referrers_snapshot)
  UNION ALL
  SELECT 'propagation_highlights', 40, repository_id, day, subject, count, uniques, uniques, 'new_path', NULL, NULL, NULL, NULL
  FROM pth WHERE day = (SELECT max(snapshot_date_utc) FROM popular_paths_snapshot)),
ranked AS (
  SELECT x.*, r.owner, r.repo, row_number() OVER (
    PARTITION BY section, r.owner, r.repo ORDER BY day DESC, count DESC, second DESC, kind, subject) AS rank
  FROM rows_of x JOIN repositories r ON r.id = x.repository_id)
SELECT section, owner, repo, CAST(rank AS INTEGER) AS rank, day, subject, count, uniques, stars AS stargazers_count,
       forks AS forks_count, watchers AS watchers_count, issues AS open_issues_count
FROM ranked WHERE rank <= k

-- Path snapshots over all dates, newest and strongest first.
SELECT r.owner, r.repo, s.snapshot_date_utc, s.path, s.title, s.count, s.uniques
FROM popular_paths_snapshot s JOIN repositories r ON r.id = s.repository_id
ORDER BY s.snapshot_date_utc DESC, s.count DESC, s.uniques DESC, r.repo, r.owner, s.path LIMIT 25

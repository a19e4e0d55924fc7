-- The most visited paths on the table's latest snapshot date.
SELECT r.owner, r.repo, s.snapshot_date_utc, s.path, s.title, s.count, s.uniques
FROM popular_paths_snapshot s JOIN repositories r ON r.id = s.repository_id
WHERE s.snapshot_date_utc = (SELECT max(snapshot_date_utc) FROM popular_paths_snapshot)
ORDER BY s.count DESC, s.uniques DESC, r.repo, r.owner, s.path LIMIT 25

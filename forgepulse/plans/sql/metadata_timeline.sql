-- Recent counter snapshots per repository.
SELECT m.snapshot_date_utc, r.owner, r.repo, m.stargazers_count, m.watchers_count, m.subscribers_count,
       m.forks_count, m.open_issues_count
FROM repository_metadata_snapshots m JOIN repositories r ON r.id = m.repository_id
ORDER BY m.snapshot_date_utc DESC, r.repo, r.owner LIMIT 25

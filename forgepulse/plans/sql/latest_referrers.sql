-- The strongest referrers on the table's latest snapshot date.
SELECT r.owner, r.repo, s.snapshot_date_utc, s.referrer, s.count, s.uniques
FROM popular_referrers_snapshot s JOIN repositories r ON r.id = s.repository_id
WHERE s.snapshot_date_utc = (SELECT max(snapshot_date_utc) FROM popular_referrers_snapshot)
ORDER BY s.count DESC, s.uniques DESC, r.repo, r.owner, s.referrer LIMIT 25

-- Per repository, its first 40 referrer-timeline rows and first 20 latest-referrer rows.
WITH s AS (SELECT r.owner, r.repo, p.* FROM popular_referrers_snapshot p JOIN repositories r ON r.id = p.repository_id)
SELECT 'referrer_timeline' AS section, owner, repo, CAST(rank AS INTEGER) AS rank, snapshot_date_utc, referrer, count, uniques FROM (
  SELECT *, row_number() OVER (PARTITION BY repository_id ORDER BY snapshot_date_utc DESC, count DESC, uniques DESC, referrer) AS rank FROM s)
WHERE rank <= 40
UNION ALL
SELECT 'latest_referrers', owner, repo, CAST(rank AS INTEGER), snapshot_date_utc, referrer, count, uniques FROM (
  SELECT *, row_number() OVER (PARTITION BY repository_id ORDER BY count DESC, uniques DESC, referrer) AS rank FROM s
  WHERE snapshot_date_utc = (SELECT max(snapshot_date_utc) FROM popular_referrers_snapshot))
WHERE rank <= 20

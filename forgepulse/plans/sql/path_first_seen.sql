-- First and last appearance, peaks and totals of each path per repository, newest arrivals first.
SELECT r.owner, r.repo, s.path, min(s.snapshot_date_utc) AS first_seen_date,
       max(s.snapshot_date_utc) AS last_seen_date, count(DISTINCT s.snapshot_date_utc) AS days_seen,
       max(s.count) AS peak_count, max(s.uniques) AS peak_uniques,
       CAST(sum(s.count) AS BIGINT) AS total_count, CAST(sum(s.uniques) AS BIGINT) AS total_uniques
FROM popular_paths_snapshot s JOIN repositories r ON r.id = s.repository_id
GROUP BY r.owner, r.repo, s.path
ORDER BY first_seen_date DESC, peak_count DESC, total_count DESC, r.repo, r.owner, s.path LIMIT 25

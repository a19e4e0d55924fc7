-- Correlation of each referrer's and each path's counts over the dates that list both.
SELECT r.owner, r.repo, f.referrer, p.path, count(*) AS days,
       CASE WHEN min(f.count) < max(f.count) AND min(p.count) < max(p.count)
            THEN round(corr(f.count, p.count), 6) + 0.0 END AS correlation
FROM popular_referrers_snapshot f
JOIN popular_paths_snapshot p USING (repository_id, snapshot_date_utc)
JOIN repositories r ON r.id = f.repository_id
GROUP BY r.owner, r.repo, f.referrer, p.path

-- Days with over three times the views of the 14 days before, and what happened around them.
WITH daily AS (
  SELECT repository_id, day_utc, max(v) AS views, max(c) AS clones FROM (
    SELECT repository_id, day_utc, count AS v, 0 AS c FROM traffic_views_daily UNION ALL
    SELECT repository_id, day_utc, 0, count FROM traffic_clones_daily) GROUP BY ALL),
based AS (
  SELECT d.*, r.owner, r.repo, (SELECT min(day_utc) FROM daily f WHERE f.repository_id = d.repository_id) AS first_day,
         (SELECT coalesce(sum(b.views), 0) FROM daily b WHERE b.repository_id = d.repository_id
          AND b.day_utc BETWEEN d.day_utc - 14 AND d.day_utc - 1) AS baseline_views
  FROM daily d JOIN repositories r ON r.id = d.repository_id),
spikes AS (SELECT * FROM based WHERE day_utc >= first_day + 14 AND views > 3 * greatest(1, baseline_views / 14.0)),
refs AS (SELECT repository_id, min(snapshot_date_utc) AS d FROM popular_referrers_snapshot GROUP BY repository_id, referrer),
pths AS (SELECT repository_id, min(snapshot_date_utc) AS d FROM popular_paths_snapshot GROUP BY repository_id, path),
trails AS (
  SELECT owner, repo, trail_days, try_strptime(substr(event_time_utc, 1, 10), '%Y-%m-%d')::DATE AS d FROM promotion_events)
SELECT owner, repo, day_utc, views, clones, baseline_views,
       (SELECT count(*) FROM trails t WHERE t.owner = s.owner AND t.repo = s.repo
        AND s.day_utc >= t.d AND s.day_utc <= t.d + t.trail_days) AS events,
       (SELECT count(*) FROM refs x WHERE x.repository_id = s.repository_id AND x.d BETWEEN s.day_utc AND s.day_utc + 6) AS new_referrers,
       (SELECT count(*) FROM pths x WHERE x.repository_id = s.repository_id AND x.d BETWEEN s.day_utc AND s.day_utc + 6) AS new_paths,
       (SELECT count(*) FROM repository_forks x WHERE x.repository_id = s.repository_id
        AND x.fork_created_at::DATE BETWEEN s.day_utc AND s.day_utc + 6) AS new_forks,
       (SELECT arg_max(stargazers_count, snapshot_date_utc) FROM repository_metadata_snapshots x
        WHERE x.repository_id = s.repository_id AND x.snapshot_date_utc BETWEEN s.day_utc AND s.day_utc + 6)
       - (SELECT arg_max(stargazers_count, snapshot_date_utc) FROM repository_metadata_snapshots x
          WHERE x.repository_id = s.repository_id AND x.snapshot_date_utc < s.day_utc) AS stars_gained
FROM spikes s

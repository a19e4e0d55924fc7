-- Referrers of snapshots at least 14 days apart, going back from each repository's latest one.
WITH RECURSIVE ends AS (
  SELECT s.repository_id, max(s.snapshot_date_utc) AS window_end
  FROM popular_referrers_snapshot s JOIN repositories r ON r.id = s.repository_id GROUP BY 1
  UNION ALL
  SELECT repository_id, before FROM (
    SELECT e.repository_id, (SELECT max(snapshot_date_utc) FROM popular_referrers_snapshot s
                             WHERE s.repository_id = e.repository_id AND s.snapshot_date_utc <= e.window_end - 14) AS before
    FROM ends e) WHERE before IS NOT NULL),
told AS (
  SELECT e.*, coalesce((SELECT sum(count) FROM traffic_views_daily v WHERE v.repository_id = e.repository_id
                        AND v.day_utc BETWEEN e.window_end - 13 AND e.window_end), 0)::BIGINT AS window_views,
         (SELECT sum(count) FROM popular_referrers_snapshot s WHERE s.repository_id = e.repository_id
          AND s.snapshot_date_utc = e.window_end)::BIGINT AS listed
  FROM ends e),
promoted AS (
  SELECT owner, repo, try_strptime(substr(event_time_utc, 1, 10), '%Y-%m-%d')::DATE AS d, trail_days,
         CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host
  FROM promotion_events)
SELECT r.owner, r.repo, t.window_end, s.referrer, s.count AS referred_views, t.window_views,
       t.window_views - t.listed AS unattributed_views,
       (SELECT count(*) FROM promoted p WHERE p.owner = r.owner AND p.repo = r.repo AND p.host = lower(s.referrer)
        AND p.d <= t.window_end AND p.d + p.trail_days >= t.window_end - 13) AS promotions
FROM told t JOIN repositories r ON r.id = t.repository_id
JOIN popular_referrers_snapshot s ON s.repository_id = t.repository_id AND s.snapshot_date_utc = t.window_end

-- Per repository, its events whose day lies within the span of its series.
WITH evw AS (
  SELECT r.id AS repository_id, r.owner, r.repo, e.id, e.title, e.event_type, e.trail_days,
         try_strptime(substr(e.event_time_utc, 1, 10), '%Y-%m-%d')::DATE AS event_day, b.f, b.l
  FROM repositories r
  JOIN promotion_events e ON e.owner = r.owner AND e.repo = r.repo
  LEFT JOIN (SELECT repository_id, min(day_utc) AS f, max(day_utc) AS l FROM
             (SELECT repository_id, day_utc FROM traffic_views_daily UNION ALL
              SELECT repository_id, day_utc FROM traffic_clones_daily) GROUP BY 1) b ON b.repository_id = r.id
  WHERE b.f IS NULL OR try_strptime(substr(e.event_time_utc, 1, 10), '%Y-%m-%d')::DATE BETWEEN b.f AND b.l
)
SELECT owner, repo, id, event_day FROM evw

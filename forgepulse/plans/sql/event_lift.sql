-- Per promotion event in its repository's window: views and clones in the trail window starting
-- on the event day against the same number of days just before it.
WITH series AS (
  SELECT k.repository_id, k.day_utc, coalesce(v.c, 0) AS views, coalesce(c.c, 0) AS clones
  FROM (SELECT repository_id, day_utc FROM traffic_views_daily UNION SELECT repository_id, day_utc FROM traffic_clones_daily) k
  JOIN repositories r ON r.id = k.repository_id
  LEFT JOIN (SELECT repository_id, day_utc, max(count) AS c FROM traffic_views_daily GROUP BY ALL) v USING (repository_id, day_utc)
  LEFT JOIN (SELECT repository_id, day_utc, max(count) AS c FROM traffic_clones_daily GROUP BY ALL) c USING (repository_id, day_utc)),
spans AS (SELECT repository_id, min(day_utc) AS f, max(day_utc) AS l FROM series GROUP BY 1),
ev AS (
  SELECT r.id AS repository_id, r.owner, r.repo, e.id, e.trail_days,
         try_strptime(substr(e.event_time_utc, 1, 10), '%Y-%m-%d')::DATE AS event_day
  FROM repositories r JOIN promotion_events e ON e.owner = r.owner AND e.repo = r.repo
  LEFT JOIN spans s ON s.repository_id = r.id
  WHERE s.f IS NULL OR try_strptime(substr(e.event_time_utc, 1, 10), '%Y-%m-%d')::DATE BETWEEN s.f AND s.l),
w AS (SELECT *, coalesce(trail_days, 3) + 1 AS window_days FROM ev WHERE event_day IS NOT NULL)
SELECT w.owner, w.repo, w.id, w.event_day, CAST(w.window_days AS INTEGER) AS window_days,
  CAST(coalesce(sum(s.views) FILTER (WHERE s.day_utc < w.event_day), 0) AS BIGINT) AS before_views,
  CAST(coalesce(sum(s.views) FILTER (WHERE s.day_utc >= w.event_day), 0) AS BIGINT) AS after_views,
  CAST(coalesce(sum(s.clones) FILTER (WHERE s.day_utc < w.event_day), 0) AS BIGINT) AS before_clones,
  CAST(coalesce(sum(s.clones) FILTER (WHERE s.day_utc >= w.event_day), 0) AS BIGINT) AS after_clones,
  CAST(coalesce(sum(s.views) FILTER (WHERE s.day_utc >= w.event_day), 0) - coalesce(sum(s.views) FILTER (WHERE s.day_utc < w.event_day), 0) AS BIGINT) AS views_lift,
  CAST(coalesce(sum(s.clones) FILTER (WHERE s.day_utc >= w.event_day), 0) - coalesce(sum(s.clones) FILTER (WHERE s.day_utc < w.event_day), 0) AS BIGINT) AS clones_lift
FROM w LEFT JOIN series s ON s.repository_id = w.repository_id
  AND s.day_utc BETWEEN w.event_day - w.window_days AND w.event_day + (w.window_days - 1)
GROUP BY w.owner, w.repo, w.id, w.event_day, w.window_days

-- Week-over-week views and clones per repository and Monday week, ranked within each week.
WITH series AS (
  SELECT k.repository_id, r.owner, r.repo, k.day_utc,
         CAST(coalesce(v.c, 0) AS BIGINT) AS views, CAST(coalesce(v.u, 0) AS BIGINT) AS unique_viewers,
         CAST(coalesce(c.c, 0) AS BIGINT) AS clones, CAST(coalesce(c.u, 0) AS BIGINT) AS unique_cloners
  FROM (SELECT repository_id, day_utc FROM traffic_views_daily
        UNION SELECT repository_id, day_utc FROM traffic_clones_daily) k
  JOIN repositories r ON r.id = k.repository_id
  LEFT JOIN (SELECT repository_id, day_utc, max(count) AS c, max(uniques) AS u FROM traffic_views_daily GROUP BY ALL) v
    ON v.repository_id = k.repository_id AND v.day_utc = k.day_utc
  LEFT JOIN (SELECT repository_id, day_utc, max(count) AS c, max(uniques) AS u FROM traffic_clones_daily GROUP BY ALL) c
    ON c.repository_id = k.repository_id AND c.day_utc = k.day_utc
), w AS (
  SELECT repository_id, owner, repo, CAST(date_trunc('week', day_utc) AS DATE) AS week_start,
         CAST(sum(views) AS BIGINT) AS week_views, CAST(sum(clones) AS BIGINT) AS week_clones
  FROM series GROUP BY ALL)
SELECT w.owner, w.repo, w.week_start, w.week_views, w.week_clones,
       coalesce(p.week_views, 0) AS prev_week_views, coalesce(p.week_clones, 0) AS prev_week_clones,
       w.week_views - coalesce(p.week_views, 0) AS views_change,
       CAST(row_number() OVER (PARTITION BY w.week_start ORDER BY w.week_views DESC, w.week_clones DESC, w.repo, w.owner) AS INTEGER) AS rank
FROM w LEFT JOIN w p ON p.repository_id = w.repository_id AND p.week_start = w.week_start - INTERVAL 7 DAY

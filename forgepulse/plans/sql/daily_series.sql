-- Daily views and clones per repository over the window, the missing side as zero.
WITH since AS (
  SELECT CAST(max(day_utc) - INTERVAL 13 DAY AS DATE) AS since
  FROM (SELECT day_utc FROM traffic_views_daily UNION ALL SELECT day_utc FROM traffic_clones_daily)
), series AS (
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
)
SELECT owner, repo, day_utc, views, unique_viewers, clones, unique_cloners FROM series, since
WHERE day_utc >= since ORDER BY repo, owner, day_utc

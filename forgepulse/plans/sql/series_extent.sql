-- First day, last day and the highest daily views or clones of the portfolio series, at least 1.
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
), p AS (SELECT day_utc, sum(views) AS v, sum(clones) AS c FROM series GROUP BY 1)
SELECT min(day_utc) AS first_day, max(day_utc) AS last_day,
       CAST(greatest(1, coalesce(max(v), 1), coalesce(max(c), 1)) AS BIGINT) AS y_max FROM p

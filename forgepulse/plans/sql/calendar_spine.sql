-- Every day between each repository's first and last series day, absent days as zeros.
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
), b AS (SELECT repository_id, owner, repo, min(day_utc) AS f, max(day_utc) AS l FROM series GROUP BY ALL),
days AS (SELECT repository_id, owner, repo, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day_utc FROM b)
SELECT d.owner, d.repo, d.day_utc, coalesce(s.views, 0) AS views, coalesce(s.unique_viewers, 0) AS unique_viewers,
       coalesce(s.clones, 0) AS clones, coalesce(s.unique_cloners, 0) AS unique_cloners, s.repository_id IS NULL AS filled
FROM days d LEFT JOIN series s ON s.repository_id = d.repository_id AND s.day_utc = d.day_utc

-- Each repository's series cut to the 14 days ending on its own last series day.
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
)
SELECT s.owner, s.repo, s.day_utc, s.views, s.unique_viewers, s.clones, s.unique_cloners
FROM series s JOIN (SELECT repository_id, max(day_utc) AS l FROM series GROUP BY 1) m USING (repository_id)
WHERE s.day_utc >= m.l - 13

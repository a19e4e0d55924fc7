-- The eight repositories with the highest velocity, numbered.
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
), velocity AS (
  SELECT s.repository_id, s.owner, s.repo, l.last_day,
    CAST(sum(CASE WHEN s.day_utc BETWEEN l.last_day - 6 AND l.last_day THEN s.views ELSE 0 END) AS BIGINT) AS last7_views,
    CAST(sum(CASE WHEN s.day_utc BETWEEN l.last_day - 13 AND l.last_day - 7 THEN s.views ELSE 0 END) AS BIGINT) AS prev7_views,
    CAST(sum(CASE WHEN s.day_utc BETWEEN l.last_day - 6 AND l.last_day THEN s.clones ELSE 0 END) AS BIGINT) AS last7_clones,
    CAST(sum(CASE WHEN s.day_utc BETWEEN l.last_day - 13 AND l.last_day - 7 THEN s.clones ELSE 0 END) AS BIGINT) AS prev7_clones,
    CAST(sum(s.views) AS BIGINT) AS views, CAST(sum(s.unique_viewers) AS BIGINT) AS unique_viewers,
    CAST(sum(s.clones) AS BIGINT) AS clones, CAST(sum(s.unique_cloners) AS BIGINT) AS unique_cloners,
    count(*) AS series_days, max(CASE WHEN s.views > 0 OR s.clones > 0 THEN s.day_utc END) AS last_active_day
  FROM series s JOIN (SELECT repository_id, max(day_utc) AS last_day FROM series GROUP BY 1) l USING (repository_id)
  GROUP BY s.repository_id, s.owner, s.repo, l.last_day
), scored AS (
  SELECT *, last7_views - prev7_views AS views_delta, last7_clones - prev7_clones AS clones_delta,
         (last7_views - prev7_views) + (last7_clones - prev7_clones) AS velocity_score FROM velocity
), profile AS (
  SELECT s.*, CASE WHEN velocity_score > 0 THEN 'rising' WHEN velocity_score < 0 THEN 'falling' ELSE 'flat' END AS trend,
         coalesce(e.n, 0) AS event_count, CAST(coalesce(r.stargazers_count, 0) AS BIGINT) AS stars,
         CAST(coalesce(r.forks_count, 0) AS BIGINT) AS forks, CAST(coalesce(r.watchers_count, 0) AS BIGINT) AS watchers,
         r.full_name, r.html_url
  FROM scored s JOIN repositories r ON r.id = s.repository_id
  LEFT JOIN (SELECT owner, repo, count(*) AS n FROM promotion_events GROUP BY ALL) e ON e.owner = s.owner AND e.repo = s.repo
)
SELECT CAST(row_number() OVER (ORDER BY velocity_score DESC, last7_views DESC, lower(repo), repo, owner) AS INTEGER) AS rank,
       owner, repo, velocity_score, last7_views, views, clones,
       '#' || row_number() OVER (ORDER BY velocity_score DESC, last7_views DESC, lower(repo), repo, owner) || ' by velocity' AS label
FROM profile ORDER BY rank LIMIT 8

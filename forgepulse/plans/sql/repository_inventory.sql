-- Catalog columns plus window totals for every repository, idle ones with zeros.
WITH since AS (
  SELECT CAST(max(day_utc) - INTERVAL 13 DAY AS DATE) AS since
  FROM (SELECT day_utc FROM traffic_views_daily UNION ALL SELECT day_utc FROM traffic_clones_daily)
), totals AS (
  SELECT r.*, CAST(coalesce(v.views, 0) AS BIGINT) AS views, CAST(coalesce(v.uv, 0) AS BIGINT) AS unique_viewers,
         CAST(coalesce(c.clones, 0) AS BIGINT) AS clones, CAST(coalesce(c.uc, 0) AS BIGINT) AS unique_cloners,
         (v.repository_id IS NOT NULL OR c.repository_id IS NOT NULL) AS active
  FROM repositories r
  LEFT JOIN (SELECT repository_id, sum(count) AS views, sum(uniques) AS uv FROM traffic_views_daily, since
             WHERE day_utc >= since GROUP BY 1) v ON v.repository_id = r.id
  LEFT JOIN (SELECT repository_id, sum(count) AS clones, sum(uniques) AS uc FROM traffic_clones_daily, since
             WHERE day_utc >= since GROUP BY 1) c ON c.repository_id = r.id
)
SELECT id, owner, repo, upstream_id, full_name, private, fork, archived, disabled, default_branch, html_url,
       pushed_at, upstream_updated_at, CAST(coalesce(stargazers_count, 0) AS BIGINT) AS stargazers_count,
       CAST(coalesce(watchers_count, 0) AS BIGINT) AS watchers_count,
       CAST(coalesce(subscribers_count, 0) AS BIGINT) AS subscribers_count,
       CAST(coalesce(forks_count, 0) AS BIGINT) AS forks_count, updated_at_utc,
       CAST(coalesce(stargazers_count, 0) AS BIGINT) AS stars, CAST(coalesce(forks_count, 0) AS BIGINT) AS forks, views, unique_viewers, clones, unique_cloners FROM totals
ORDER BY views DESC, clones DESC, repo, owner, id

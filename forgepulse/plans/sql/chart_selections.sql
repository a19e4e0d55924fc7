-- Chart figures of all repositories, each owner and each repository, over all days or the last 14, 30 or 90.
WITH days AS (
  SELECT repository_id, day_utc, max(v) AS v, max(vu) AS vu, max(c) AS c, max(cu) AS cu FROM (
    SELECT repository_id, day_utc, count AS v, uniques AS vu, 0 AS c, 0 AS cu FROM traffic_views_daily
    UNION ALL SELECT repository_id, day_utc, 0, 0, count, uniques FROM traffic_clones_daily) GROUP BY ALL
), chosen AS (
  SELECT 'all' AS scope, 'ALL' AS owner, 'ALL' AS repo
  UNION SELECT 'owner', owner, 'ALL' FROM repositories
  UNION SELECT 'repository', owner, repo FROM repositories
), daily AS (
  SELECT s.scope, s.owner, s.repo, d.day_utc, sum(v) AS v, sum(vu) AS vu, sum(c) AS c, sum(cu) AS cu
  FROM chosen s
  JOIN repositories r ON (s.scope = 'all' OR r.owner = s.owner) AND (s.scope <> 'repository' OR r.repo = s.repo)
  JOIN days d ON d.repository_id = r.id GROUP BY ALL
), spans AS (
  SELECT s.*, w.n, (SELECT max(day_utc) FROM daily d WHERE d.scope = s.scope AND d.owner = s.owner AND d.repo = s.repo) AS last_day
  FROM chosen s CROSS JOIN (VALUES (NULL), (14), (30), (90)) w(n)
), figures AS (
  SELECT s.scope, s.owner, s.repo, coalesce(CAST(s.n AS VARCHAR), 'all') AS window_days, min(d.day_utc) AS first_day,
         max(d.day_utc) AS last_day, count(d.day_utc) AS series_days, sum(v) AS v, sum(vu) AS vu, sum(c) AS c, sum(cu) AS cu,
         greatest(1, coalesce(max(v), 1), coalesce(max(c), 1)) AS y_max
  FROM spans s LEFT JOIN daily d ON d.scope = s.scope AND d.owner = s.owner AND d.repo = s.repo
       AND (s.n IS NULL OR date_diff('day', d.day_utc, s.last_day) < s.n)
  GROUP BY ALL
)
SELECT scope, f.owner, f.repo, window_days, first_day, last_day, series_days,
       CAST(coalesce(v, 0) AS BIGINT) AS views, CAST(coalesce(vu, 0) AS BIGINT) AS unique_viewers,
       CAST(coalesce(c, 0) AS BIGINT) AS clones, CAST(coalesce(cu, 0) AS BIGINT) AS unique_cloners, CAST(y_max AS BIGINT) AS y_max,
       (SELECT count(*) FROM promotion_events e
        WHERE (scope = 'all' OR e.owner = f.owner) AND (scope <> 'repository' OR e.repo = f.repo)
          AND (f.first_day IS NULL
               OR try_strptime(substr(e.event_time_utc, 1, 10), '%Y-%m-%d')::DATE BETWEEN f.first_day AND f.last_day)) AS events
FROM figures f

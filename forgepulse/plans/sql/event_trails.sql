-- Events placed on the all-repository daily series with where each trail ends.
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
), evw AS (
  SELECT r.id AS repository_id, r.owner, r.repo, e.id, e.title, e.event_type, e.trail_days,
         try_strptime(substr(e.event_time_utc, 1, 10), '%Y-%m-%d')::DATE AS event_day, b.f, b.l
  FROM repositories r
  JOIN promotion_events e ON e.owner = r.owner AND e.repo = r.repo
  LEFT JOIN (SELECT repository_id, min(day_utc) AS f, max(day_utc) AS l FROM
             (SELECT repository_id, day_utc FROM traffic_views_daily UNION ALL
              SELECT repository_id, day_utc FROM traffic_clones_daily) GROUP BY 1) b ON b.repository_id = r.id
  WHERE b.f IS NULL OR try_strptime(substr(e.event_time_utc, 1, 10), '%Y-%m-%d')::DATE BETWEEN b.f AND b.l
),
days AS (SELECT day_utc, row_number() OVER (ORDER BY day_utc) AS idx, count(*) OVER () AS n
         FROM (SELECT DISTINCT day_utc FROM series)),
placed AS (SELECT DISTINCT ON (e.id) e.id, e.event_day, e.title, e.event_type, coalesce(e.trail_days, 3) AS t, d.idx, d.n
           FROM evw e JOIN days d ON d.day_utc = e.event_day)
SELECT p.id, p.event_day, d2.day_utc AS trail_end_day, CAST(p.event_day + p.t AS DATE) AS calendar_end_day,
       coalesce(nullif(p.title, ''), nullif(p.event_type, ''), 'event') AS label
FROM placed p JOIN days d2 ON d2.idx = least(p.idx + p.t, p.n)

-- Each repository's months from its first to its last traffic day, with what happened in each.
WITH daily AS (
  SELECT repository_id, day_utc, count AS v, uniques AS uv, 0 AS c, 0 AS uc FROM traffic_views_daily UNION ALL
  SELECT repository_id, day_utc, 0, 0, count, uniques FROM traffic_clones_daily),
months AS (
  SELECT repository_id, unnest(generate_series(f, l, INTERVAL 1 MONTH))::DATE AS month
  FROM (SELECT repository_id, date_trunc('month', min(day_utc)) AS f, date_trunc('month', max(day_utc)) AS l
        FROM daily GROUP BY 1)),
firsts AS (
  SELECT repository_id, 'r' AS k, min(snapshot_date_utc) AS d FROM popular_referrers_snapshot GROUP BY repository_id, referrer
  UNION ALL
  SELECT repository_id, 'p', min(snapshot_date_utc) FROM popular_paths_snapshot GROUP BY repository_id, path),
told AS (
  SELECT r.owner, r.repo, m.month,
    (SELECT coalesce(sum(v), 0) FROM daily d WHERE d.repository_id = r.id AND date_trunc('month', day_utc) = m.month)::BIGINT AS views,
    (SELECT coalesce(sum(uv), 0) FROM daily d WHERE d.repository_id = r.id AND date_trunc('month', day_utc) = m.month)::BIGINT AS unique_viewers,
    (SELECT coalesce(sum(c), 0) FROM daily d WHERE d.repository_id = r.id AND date_trunc('month', day_utc) = m.month)::BIGINT AS clones,
    (SELECT coalesce(sum(uc), 0) FROM daily d WHERE d.repository_id = r.id AND date_trunc('month', day_utc) = m.month)::BIGINT AS unique_cloners,
    (SELECT max_by(stargazers_count, snapshot_date_utc) FROM repository_metadata_snapshots s
     WHERE s.repository_id = r.id AND date_trunc('month', snapshot_date_utc) = m.month) AS stars,
    (SELECT max_by(stargazers_count, snapshot_date_utc) FROM repository_metadata_snapshots s
     WHERE s.repository_id = r.id AND snapshot_date_utc < m.month) AS before,
    (SELECT count(*) FROM repository_forks f WHERE f.repository_id = r.id
     AND date_trunc('month', f.fork_created_at AT TIME ZONE 'UTC') = m.month) AS new_forks,
    (SELECT count(*) FROM firsts f WHERE f.repository_id = r.id AND k = 'r' AND date_trunc('month', d) = m.month) AS new_referrers,
    (SELECT count(*) FROM firsts f WHERE f.repository_id = r.id AND k = 'p' AND date_trunc('month', d) = m.month) AS new_paths,
    (SELECT count(*) FROM promotion_events e WHERE e.owner = r.owner AND e.repo = r.repo
     AND date_trunc('month', try_strptime(substr(e.event_time_utc, 1, 10), '%Y-%m-%d')) = m.month) AS promotions
  FROM months m JOIN repositories r ON r.id = m.repository_id)
SELECT owner, repo, month, views, unique_viewers, clones, unique_cloners,
       CASE WHEN views <> 0 THEN clones / views END AS clones_per_view, stars, stars - before AS stars_gained,
       new_forks, new_referrers, new_paths, promotions
FROM told

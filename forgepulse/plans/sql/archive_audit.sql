-- Rows of every table that share a key or refer to nothing.
SELECT 'collection_runs' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM collection_runs) AS row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM collection_runs GROUP BY run_uuid HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'repositories' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM repositories) AS row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM repositories GROUP BY owner, repo HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'traffic_views_daily' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM traffic_views_daily) AS row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM traffic_views_daily GROUP BY repository_id, day_utc HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'traffic_views_daily', 'unknown_repository', (SELECT count(*) FROM traffic_views_daily),
       (SELECT count(*) FROM traffic_views_daily WHERE repository_id NOT IN (SELECT id FROM repositories))
UNION ALL
SELECT 'traffic_views_daily', 'unknown_run', (SELECT count(*) FROM traffic_views_daily),
       (SELECT count(*) FROM traffic_views_daily WHERE source_run_id NOT IN (SELECT id FROM collection_runs))
UNION ALL
SELECT 'traffic_clones_daily' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM traffic_clones_daily) AS row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM traffic_clones_daily GROUP BY repository_id, day_utc HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'traffic_clones_daily', 'unknown_repository', (SELECT count(*) FROM traffic_clones_daily),
       (SELECT count(*) FROM traffic_clones_daily WHERE repository_id NOT IN (SELECT id FROM repositories))
UNION ALL
SELECT 'traffic_clones_daily', 'unknown_run', (SELECT count(*) FROM traffic_clones_daily),
       (SELECT count(*) FROM traffic_clones_daily WHERE source_run_id NOT IN (SELECT id FROM collection_runs))
UNION ALL
SELECT 'popular_paths_snapshot' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM popular_paths_snapshot) AS row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM popular_paths_snapshot GROUP BY repository_id, snapshot_date_utc, path HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'popular_paths_snapshot', 'unknown_repository', (SELECT count(*) FROM popular_paths_snapshot),
       (SELECT count(*) FROM popular_paths_snapshot WHERE repository_id NOT IN (SELECT id FROM repositories))
UNION ALL
SELECT 'popular_paths_snapshot', 'unknown_run', (SELECT count(*) FROM popular_paths_snapshot),
       (SELECT count(*) FROM popular_paths_snapshot WHERE source_run_id NOT IN (SELECT id FROM collection_runs))
UNION ALL
SELECT 'popular_referrers_snapshot' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM popular_referrers_snapshot) AS row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM popular_referrers_snapshot GROUP BY repository_id, snapshot_date_utc, referrer HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'popular_referrers_snapshot', 'unknown_repository', (SELECT count(*) FROM popular_referrers_snapshot),
       (SELECT count(*) FROM popular_referrers_snapshot WHERE repository_id NOT IN (SELECT id FROM repositories))
UNION ALL
SELECT 'popular_referrers_snapshot', 'unknown_run', (SELECT count(*) FROM popular_referrers_snapshot),
       (SELECT count(*) FROM popular_referrers_snapshot WHERE source_run_id NOT IN (SELECT id FROM collection_runs))
UNION ALL
SELECT 'repository_metadata_snapshots' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM repository_metadata_snapshots) AS row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM repository_metadata_snapshots GROUP BY repository_id, snapshot_date_utc HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'repository_metadata_snapshots', 'unknown_repository', (SELECT count(*) FROM repository_metadata_snapshots),
       (SELECT count(*) FROM repository_metadata_snapshots WHERE repository_id NOT IN (SELECT id FROM repositories))
UNION ALL
SELECT 'repository_metadata_snapshots', 'unknown_run', (SELECT count(*) FROM repository_metadata_snapshots),
       (SELECT count(*) FROM repository_metadata_snapshots WHERE source_run_id NOT IN (SELECT id FROM collection_runs))
UNION ALL
SELECT 'repository_forks' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM repository_forks) AS row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM repository_forks GROUP BY repository_id, fork_full_name HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'repository_forks', 'unknown_repository', (SELECT count(*) FROM repository_forks),
       (SELECT count(*) FROM repository_forks WHERE repository_id NOT IN (SELECT id FROM repositories))

-- Each day judged by itself against all answers, then joined into stretches of one state.
WITH requests AS (
  SELECT endpoint AS kind, owner, repo, CAST(fetched_at_utc AT TIME ZONE 'UTC' AS DATE) AS d,
         coalesce(status_code BETWEEN 200 AND 299 AND json_valid(body)
                  AND json_type(CASE WHEN json_valid(body) THEN body END, '$.' || endpoint) = 'ARRAY', false) AS answered
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
        FROM (SELECT * FROM landed_responses UNION SELECT * FROM catchup_responses) WHERE endpoint IN ('views', 'clones'))
  WHERE rn = 1),
stored AS (
  SELECT 'views' AS kind, repository_id, source_run_id FROM traffic_views_daily
  UNION SELECT 'clones', repository_id, source_run_id FROM traffic_clones_daily),
known AS (
  SELECT kind, owner, repo, d, bool_or(answered) AS answered FROM (
    SELECT * FROM requests UNION ALL
    SELECT s.kind, r.owner, r.repo, CAST(c.collected_at_utc AT TIME ZONE 'UTC' AS DATE), true
    FROM stored s JOIN repositories r ON r.id = s.repository_id JOIN collection_runs c ON c.id = s.source_run_id)
  GROUP BY ALL),
days AS (
  SELECT kind, owner, repo, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT kind, owner, repo, min(d) - 14 AS f, max(d) AS l FROM known GROUP BY ALL)),
judged AS (
  SELECT d.kind, d.owner, d.repo, d.day,
         CASE WHEN bool_or(k.d > d.day) THEN 'final' WHEN bool_or(k.d = d.day) THEN 'partial' ELSE 'uncovered' END AS state
  FROM days d LEFT JOIN known k ON k.kind = d.kind AND k.owner = d.owner AND k.repo IS NOT DISTINCT FROM d.repo AND k.answered
       AND k.d BETWEEN d.day AND d.day + 14
  GROUP BY ALL)
SELECT kind, owner, repo, min(day) AS first_day, max(day) AS last_day, count(*) AS days, state FROM (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY kind, owner, repo, state ORDER BY day) AS INTEGER) AS stretch FROM judged)
GROUP BY kind, owner, repo, state, stretch

-- The 25 most recent failed requests (last landed row of each request, first landed id), with
-- the run's collection time and the collector's error text.
WITH d AS (SELECT DISTINCT * FROM landed_responses WHERE endpoint <> 'discover_repos'),
k AS (SELECT *, min(id) OVER (PARTITION BY run_id, owner, repo, endpoint) AS first_id,
             row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn FROM d),
failed AS (SELECT * FROM k WHERE rn = 1 AND NOT coalesce(status_code BETWEEN 200 AND 299, false))
SELECT failed.first_id AS response_id, failed.run_id, r.collected_at_utc, failed.owner, failed.repo,
       failed.endpoint, failed.status_code,
  CASE WHEN status_code BETWEEN 200 AND 299 THEN NULL
       WHEN status_code IS NOT NULL THEN 'HTTP ' || status_code ||
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.message') = 'VARCHAR'
                   AND length(json_extract_string(body, '$.message')) > 0 THEN ': ' || json_extract_string(body, '$.message')
              WHEN length(body) > 0 AND NOT json_valid(body) THEN ': non-JSON error body'
              ELSE '' END
       WHEN transport_error = 'timeout' THEN 'Timeout'
       ELSE 'URL error: ' || coalesce(transport_error, '') END AS error
FROM failed JOIN collection_runs r ON r.id = failed.run_id
ORDER BY response_id DESC LIMIT 25

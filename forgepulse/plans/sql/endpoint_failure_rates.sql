-- Requests, failures and failure rate per endpoint and fetch day, over the last landed row of each request.
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, owner, repo, endpoint ORDER BY id DESC) AS rn
                 FROM landed_responses WHERE endpoint <> 'discover_repos') WHERE rn = 1),
f AS (SELECT endpoint, CAST(fetched_at_utc AT TIME ZONE 'UTC' AS DATE) AS fetch_day,
             coalesce(status_code BETWEEN 200 AND 299, false) AS ok, status_code FROM last)
SELECT endpoint, fetch_day, count(*) AS requests, count(*) FILTER (WHERE NOT ok) AS failures,
       count(*) FILTER (WHERE NOT ok AND status_code IS NOT NULL) AS http_failures,
       count(*) FILTER (WHERE NOT ok AND status_code IS NULL) AS transport_failures,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_rate
FROM f GROUP BY ALL

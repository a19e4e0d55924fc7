-- Referrers per host in lower case, over all registered repositories.
WITH n AS (
  SELECT lower(s.referrer) AS host, s.* FROM popular_referrers_snapshot s
  WHERE s.repository_id IN (SELECT id FROM repositories))
SELECT n.host, count(DISTINCT referrer) AS spellings, count(DISTINCT repository_id) AS repositories,
       min(snapshot_date_utc) AS first_seen_date, max(snapshot_date_utc) AS last_seen_date,
       count(DISTINCT snapshot_date_utc) AS days_seen,
       max(p.peak_count) AS peak_count,
       sum(n.count) AS total_count, sum(uniques) AS total_uniques
FROM n JOIN (SELECT host, max(c) AS peak_count FROM (SELECT host, sum(count) AS c FROM n GROUP BY host, snapshot_date_utc)
             GROUP BY host) p ON p.host = n.host
GROUP BY n.host

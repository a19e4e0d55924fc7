-- The ten referrers with the largest total snapshot count across all repositories.
SELECT CAST(row_number() OVER (ORDER BY est_total DESC, referrer) AS INTEGER) AS rank, referrer, est_total FROM (
  SELECT referrer, CAST(sum(count) AS BIGINT) AS est_total FROM popular_referrers_snapshot GROUP BY 1)
ORDER BY rank LIMIT 10

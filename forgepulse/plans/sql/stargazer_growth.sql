-- Change of stars, forks and subscribers since each repository's previous snapshot.
SELECT r.owner, r.repo, m.snapshot_date_utc, m.stargazers_count,
       m.stargazers_count - lag(m.stargazers_count) OVER w AS star_delta,
       m.forks_count - lag(m.forks_count) OVER w AS fork_delta,
       m.subscribers_count - lag(m.subscribers_count) OVER w AS subscriber_delta,
       CAST(m.snapshot_date_utc - lag(m.snapshot_date_utc) OVER w AS INTEGER) AS days_since_previous
FROM repository_metadata_snapshots m JOIN repositories r ON r.id = m.repository_id
WINDOW w AS (PARTITION BY m.repository_id ORDER BY m.snapshot_date_utc)

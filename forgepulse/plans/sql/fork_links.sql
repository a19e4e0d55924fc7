-- Display name, link and days of each fork as the fork table shows them.
SELECT r.owner, r.repo, f.fork_full_name,
       coalesce(nullif(f.fork_full_name, ''), coalesce(f.fork_owner, '') || '/' || coalesce(f.fork_repo, '')) AS display_name,
       coalesce(nullif(f.html_url, ''),
                CASE WHEN coalesce(f.fork_full_name, '') <> '' THEN 'https://forge.example/' || f.fork_full_name END,
                CASE WHEN coalesce(f.fork_owner, '') <> '' AND coalesce(f.fork_repo, '') <> ''
                     THEN 'https://forge.example/' || f.fork_owner || '/' || f.fork_repo END, '') AS url,
       CAST(f.fork_created_at AT TIME ZONE 'UTC' AS DATE) AS created_day, CAST(f.pushed_at AT TIME ZONE 'UTC' AS DATE) AS pushed_day,
       CAST(coalesce(f.stargazers_count, 0) AS BIGINT) AS stargazers_count
FROM repository_forks f JOIN repositories r ON r.id = f.repository_id

-- Direct forks of registered repositories, most recently pushed first.
SELECT r.owner, r.repo, f.fork_full_name, f.fork_owner, f.fork_repo, f.fork_created_at, f.default_branch,
       f.html_url, f.pushed_at, CAST(coalesce(f.stargazers_count, 0) AS BIGINT) AS stargazers_count
FROM repository_forks f JOIN repositories r ON r.id = f.repository_id
ORDER BY f.pushed_at DESC NULLS LAST, r.owner, r.repo, f.fork_full_name

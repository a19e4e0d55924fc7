-- The repository dimension with counters as zero for NULL and star and fork aliases.
SELECT id, owner, repo, upstream_id, full_name, private, fork, archived, disabled, default_branch, html_url,
       pushed_at, upstream_updated_at, CAST(coalesce(stargazers_count, 0) AS BIGINT) AS stargazers_count,
       CAST(coalesce(watchers_count, 0) AS BIGINT) AS watchers_count,
       CAST(coalesce(subscribers_count, 0) AS BIGINT) AS subscribers_count,
       CAST(coalesce(forks_count, 0) AS BIGINT) AS forks_count, updated_at_utc,
       CAST(coalesce(stargazers_count, 0) AS BIGINT) AS stars, CAST(coalesce(forks_count, 0) AS BIGINT) AS forks FROM repositories ORDER BY owner, repo, id

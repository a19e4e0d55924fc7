-- Stars, watchers and subscribers of every repository, most starred first.
SELECT owner, repo, CAST(coalesce(stargazers_count, 0) AS BIGINT) AS stars,
       CAST(coalesce(watchers_count, 0) AS BIGINT) AS watchers,
       CAST(coalesce(subscribers_count, 0) AS BIGINT) AS subscribers
FROM repositories ORDER BY stars DESC, owner, repo

-- The collection run with the highest id.
SELECT * FROM collection_runs ORDER BY id DESC LIMIT 1

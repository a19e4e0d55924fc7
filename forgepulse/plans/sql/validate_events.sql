-- Each submitted change with the first rule it breaks (NULL when valid).
WITH c AS (
  SELECT change_seq, regexp_replace(op, '^\s+|\s+$', '', 'g') AS op, nullif(regexp_replace(id, '^\s+|\s+$', '', 'g'), '') AS id,
         nullif(regexp_replace(repo, '^\s+|\s+$', '', 'g'), '') AS repo, nullif(regexp_replace(event_type, '^\s+|\s+$', '', 'g'), '') AS event_type, nullif(regexp_replace(platform, '^\s+|\s+$', '', 'g'), '') AS platform,
         nullif(regexp_replace(title, '^\s+|\s+$', '', 'g'), '') AS title, nullif(regexp_replace(trail_days, '^\s+|\s+$', '', 'g'), '') AS trail_days
  FROM event_changes),
r AS (
  SELECT change_seq, CASE
    WHEN op IS NULL OR op NOT IN ('insert', 'patch', 'upsert', 'delete') THEN 'unknown op'
    WHEN id IS NOT NULL AND id <> '0' AND NOT coalesce(regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL, false) THEN 'invalid id'
    WHEN op IN ('patch', 'delete') AND (id IS NULL OR id = '0') THEN 'invalid id'
    WHEN op IN ('insert', 'upsert') AND repo IS NULL THEN 'missing required field: repo'
    WHEN op IN ('insert', 'upsert') AND event_type IS NULL THEN 'missing required field: event_type'
    WHEN op IN ('insert', 'upsert') AND platform IS NULL THEN 'missing required field: platform'
    WHEN op IN ('insert', 'upsert') AND title IS NULL THEN 'missing required field: title'
    WHEN trail_days IS NOT NULL AND NOT regexp_full_match(trail_days, '[+-]?[0-9]+') THEN 'invalid trail_days'
    WHEN trail_days IS NOT NULL AND coalesce(TRY_CAST(trail_days AS INTEGER) NOT BETWEEN 0 AND 365, true)
      THEN 'trail_days must be between 0 and 365'
  END AS reject_reason FROM c)
SELECT change_seq, reject_reason IS NULL AS valid, reject_reason FROM r

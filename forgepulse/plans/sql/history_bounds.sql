-- First and last stored traffic day and the number of distinct stored days.
SELECT min(day_utc) AS first_day, max(day_utc) AS last_day, count(DISTINCT day_utc) AS stored_days
FROM (SELECT day_utc FROM traffic_views_daily UNION ALL SELECT day_utc FROM traffic_clones_daily)

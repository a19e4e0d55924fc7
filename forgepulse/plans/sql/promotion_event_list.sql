-- All promotion events, newest first by their time text, then id.
SELECT * FROM promotion_events ORDER BY event_time_utc DESC, id DESC

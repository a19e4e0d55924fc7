-- The default owner's promotion events, newest first, at most 50.
SELECT * FROM promotion_events WHERE owner = 'hollowpine-labs' ORDER BY event_time_utc DESC, id DESC LIMIT 50

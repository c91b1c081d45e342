-- The clicks of user 'Tom', exact match.
SELECT seq, user_name, url, ts_ms, ingest_ts FROM click_events WHERE user_name = 'Tom'

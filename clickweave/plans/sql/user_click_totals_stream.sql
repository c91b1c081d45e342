-- Valid clicks per user.
SELECT user_name, count(*)::BIGINT AS cnt FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1

-- After each valid click, its user's clicks so far (in seq order).
SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq)::BIGINT AS cnt
FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL

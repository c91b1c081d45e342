-- Clicks per user in 10 s tumbling windows.
SELECT user_name,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end,
       count(*)::BIGINT AS cnt
FROM click_events
WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY 1, 2, 3

-- Views per URL in 10 s tumbling windows.
SELECT url, count(*)::BIGINT AS cnt,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end
FROM click_events
WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY 1, 3, 4

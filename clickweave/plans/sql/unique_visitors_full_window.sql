-- Exact distinct users per 10 s window.
SELECT ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end,
       count(DISTINCT user_name)::BIGINT AS uv
FROM click_events
WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY 1, 2

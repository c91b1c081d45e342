-- Clicks per user in 1 h windows sliding by 5 min; each click lies in 12 windows.
WITH w AS (
  SELECT user_name, ts_ms - (((ts_ms % 300000) + 300000) % 300000) - k * 300000 AS window_start
  FROM click_events, range(12) t(k)
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT user_name, window_start, window_start + 3600000 AS window_end, count(*)::BIGINT AS cnt
FROM w GROUP BY 1, 2

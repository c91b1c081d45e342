-- Exact distinct users in 10 s windows sliding by 5 s; each click lies in two windows.
WITH w AS (
  SELECT user_name, ts_ms - (((ts_ms % 5000) + 5000) % 5000) - k * 5000 AS window_start
  FROM click_events, range(2) t(k)
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT window_start, window_start + 10000 AS window_end, count(DISTINCT user_name)::BIGINT AS uv
FROM w GROUP BY 1

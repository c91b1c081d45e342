-- Clicks per user per 10 s window, dropping a click when the watermark before it (largest earlier
-- ts_ms - 1, in seq order) already reached its window's end - 1.
WITH w AS (
  SELECT user_name, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT user_name, window_start, window_start + 10000 AS window_end, count(*)::BIGINT AS cnt
FROM w WHERE wm IS NULL OR wm < window_start + 9999 GROUP BY 1, 2

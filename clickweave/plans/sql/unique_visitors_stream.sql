-- Distinct users per 10 s window among the clicks kept by the per-click watermark.
WITH w AS (
  SELECT user_name, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT window_start, window_start + 10000 AS window_end, count(DISTINCT user_name)::BIGINT AS uv
FROM w WHERE wm IS NULL OR wm < window_start + 9999 GROUP BY 1

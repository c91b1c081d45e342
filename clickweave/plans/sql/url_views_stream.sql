-- Views per URL per 10 s window, dropping clicks for windows the per-click watermark had closed.
WITH w AS (
  SELECT url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT url, count(*)::BIGINT AS cnt, window_start, window_start + 10000 AS window_end
FROM w WHERE wm IS NULL OR wm < window_start + 9999 GROUP BY 1, 3

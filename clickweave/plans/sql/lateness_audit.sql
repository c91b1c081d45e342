-- Per valid click, the global watermark on arrival (largest earlier ts_ms - 2000 - 1).
WITH w AS (
  SELECT seq, user_name, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS watermark_ms
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT seq, user_name, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS behind,
       watermark_ms - ts_ms AS lag_ms
FROM w

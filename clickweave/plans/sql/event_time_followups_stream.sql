-- Click echoes with the watermark before them, and timers at ts_ms + 10 s.  A request that the watermark
-- has reached already fires at its own click; equal pending ones share one firing, at the first click
-- whose watermark reaches them, or at the end of the input.
WITH m AS (
  SELECT seq, user_name, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm_before,
         max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 2001 AS wm_after
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), pending AS (
  SELECT DISTINCT user_name, ts_ms + 10000 AS time_ms FROM m WHERE wm_after < ts_ms + 10000
), levels AS (
  SELECT wm_after, min(seq) AS seq FROM m GROUP BY 1
)
SELECT 'click' AS kind, user_name, ts_ms AS time_ms, wm_before AS watermark_ms, seq FROM m
UNION ALL
SELECT 'timer', user_name, ts_ms + 10000, wm_after, seq FROM m WHERE wm_after >= ts_ms + 10000
UNION ALL
SELECT 'timer', p.user_name, p.time_ms, l.wm_after, l.seq FROM pending p ASOF LEFT JOIN levels l ON l.wm_after >= p.time_ms

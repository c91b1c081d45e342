-- PV, UV and PV per UV in 10 s windows sliding by 2 s, each click kept in the windows the
-- per-click watermark had not closed.
WITH c AS (SELECT user_name, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
w AS (
  SELECT user_name, wm, ts_ms - (((ts_ms % 2000) + 2000) % 2000) - k * 2000 AS window_start
  FROM c, range(5) t(k)
), a AS (
  SELECT window_start, count(*)::BIGINT AS pv, count(DISTINCT user_name)::BIGINT AS uv
  FROM w WHERE wm IS NULL OR wm < window_start + 9999 GROUP BY 1
)
SELECT window_start, window_start + 10000 AS window_end, pv, uv, (pv // uv)::DOUBLE AS pv_per_uv, pv / uv AS pv_per_uv_exact
FROM a

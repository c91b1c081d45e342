-- Site-wide PV, UV and PV per UV (truncated and exact) in 10 s windows sliding by 2 s.
WITH w AS (
  SELECT user_name, ts_ms - (((ts_ms % 2000) + 2000) % 2000) - k * 2000 AS window_start
  FROM click_events, range(5) t(k)
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), a AS (
  SELECT window_start, count(*)::BIGINT AS pv, count(DISTINCT user_name)::BIGINT AS uv FROM w GROUP BY 1
)
SELECT window_start, window_start + 10000 AS window_end, pv, uv,
       (pv // uv)::DOUBLE AS pv_per_uv, pv / uv AS pv_per_uv_exact
FROM a

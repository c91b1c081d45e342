-- Per 10 s window, clicks on time, as late updates and too late.
WITH w AS (
  SELECT seq, user_name, url, ts_ms,
         ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), c AS (
  SELECT *, window_start + 10000 AS window_end,
         CASE WHEN wm IS NULL OR wm < window_start + 9999 THEN 'on_time'
              WHEN wm < window_start + 9999 + 60000 THEN 'late_update' ELSE 'too_late' END AS status
  FROM w
)
SELECT window_start, window_end,
       count(*) FILTER (WHERE status = 'on_time')::BIGINT AS on_time,
       count(*) FILTER (WHERE status = 'late_update')::BIGINT AS late_update,
       count(*) FILTER (WHERE status = 'too_late')::BIGINT AS too_late
FROM c GROUP BY 1, 2

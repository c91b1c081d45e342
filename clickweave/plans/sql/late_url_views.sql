-- URL views per 10 s window, 2 s delay, 1 min lateness: first counts, then one row per tolerated late click.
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
SELECT url, window_start, window_end, count(*)::BIGINT AS cnt, false AS is_update
FROM c WHERE status = 'on_time' GROUP BY 1, 2, 3
UNION ALL
SELECT l.url, l.window_start, l.window_end,
       (coalesce((SELECT count(*) FROM c o WHERE o.status = 'on_time' AND o.url = l.url AND o.window_start = l.window_start), 0)
        + row_number() OVER (PARTITION BY l.url, l.window_start ORDER BY l.seq))::BIGINT AS cnt,
       true AS is_update
FROM c l WHERE l.status = 'late_update'

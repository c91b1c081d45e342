-- The two most active users per 10 s window (ties: smaller name first).
WITH c AS (
  SELECT ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start, user_name, count(*)::BIGINT AS cnt
  FROM click_events
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT window_start, window_start + 10000 AS window_end,
         row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, user_name)::INTEGER AS rnk, user_name, cnt
  FROM c
)
SELECT * FROM r WHERE rnk <= 2

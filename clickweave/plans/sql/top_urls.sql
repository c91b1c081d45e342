-- The two most viewed URLs per 10 s window sliding by 5 s (ties: smaller URL first).
WITH w AS (
  SELECT url, ts_ms - (((ts_ms % 5000) + 5000) % 5000) - k * 5000 AS window_start
  FROM click_events, range(2) t(k)
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), c AS (
  SELECT window_start, url, count(*)::BIGINT AS cnt FROM w GROUP BY 1, 2
), r AS (
  SELECT window_start, window_start + 10000 AS window_end,
         row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url)::INTEGER AS rnk, url, cnt
  FROM c
)
SELECT * FROM r WHERE rnk <= 2

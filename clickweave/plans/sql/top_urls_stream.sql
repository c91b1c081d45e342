-- Top 2 URLs per 10 s window sliding by 5 s over the clicks kept by the per-click watermark.
WITH c AS (SELECT url, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
w AS (
  SELECT url, wm, ts_ms - (((ts_ms % 5000) + 5000) % 5000) - k * 5000 AS window_start FROM c, range(2) t(k)
), n AS (
  SELECT window_start, url, count(*)::BIGINT AS cnt FROM w WHERE wm IS NULL OR wm < window_start + 9999 GROUP BY 1, 2
), r AS (
  SELECT window_start, window_start + 10000 AS window_end,
         row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url)::INTEGER AS rnk, url, cnt
  FROM n
)
SELECT * FROM r WHERE rnk <= 2

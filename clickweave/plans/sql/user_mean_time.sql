-- Mean event time per user and 10 s window, floor of the exact mean, with UTC text.
WITH m AS (
  SELECT user_name,
         ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start,
         floor(sum(ts_ms::HUGEINT) / count(*))::BIGINT AS mean_ms
  FROM click_events
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
  GROUP BY 1, 2
)
SELECT user_name, window_start, window_start + 10000 AS window_end, mean_ms,
       strftime(make_timestamp(mean_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
         regexp_replace(lpad((((mean_ms % 1000) + 1000) % 1000)::VARCHAR, 3, '0'), '0{1,2}$', '') AS mean_text
FROM m

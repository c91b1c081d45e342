-- Views per URL in 10 s windows sliding by 5 s; each click lies in two windows.
WITH v AS (
  SELECT url, ts_ms FROM click_events
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), w AS (
  SELECT url, ts_ms - (((ts_ms % 5000) + 5000) % 5000) - k * 5000 AS window_start
  FROM v, range(2) t(k)
)
SELECT url, count(*)::BIGINT AS cnt, window_start, window_start + 10000 AS window_end
FROM w GROUP BY url, window_start

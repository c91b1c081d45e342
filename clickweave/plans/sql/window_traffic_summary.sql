-- One row per 10 s window: pv, uv, distinct URLs and the most viewed URL (ties: smallest URL).
WITH v AS (
  SELECT user_name, url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start
  FROM click_events
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), u AS (
  SELECT window_start, url, count(*) AS n FROM v GROUP BY 1, 2
), top AS (
  SELECT window_start, url AS top_url, n AS top_url_cnt,
         row_number() OVER (PARTITION BY window_start ORDER BY n DESC, url) AS r
  FROM u
), a AS (
  SELECT window_start, count(*)::BIGINT AS pv, count(DISTINCT user_name)::BIGINT AS uv,
         count(DISTINCT url)::BIGINT AS urls
  FROM v GROUP BY 1
)
SELECT a.window_start, a.window_start + 10000 AS window_end, pv, uv, urls, top_url, top_url_cnt::BIGINT AS top_url_cnt
FROM a JOIN top ON a.window_start = top.window_start AND top.r = 1

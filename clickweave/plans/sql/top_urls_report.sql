-- The top-2 URL lists of the 10 s / 5 s windows as printable blocks, CR LF after every line.
WITH w AS (
  SELECT url, ts_ms - (((ts_ms % 5000) + 5000) % 5000) - k * 5000 AS window_start
  FROM click_events, range(2) t(k)
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), c AS (
  SELECT window_start, url, count(*)::BIGINT AS cnt FROM w GROUP BY 1, 2
), r AS (
  SELECT window_start, url, cnt, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rnk FROM c
), l AS (
  SELECT window_start,
         string_agg('No.' || rnk || ' url is ' || url || ' count is ' || cnt || chr(13) || chr(10), '' ORDER BY rnk) AS body
  FROM r WHERE rnk <= 2 GROUP BY 1
)
SELECT window_start + 10000 AS window_end,
       repeat('-', 23) || chr(13) || chr(10) || '窗口结束时间: ' ||
       strftime(make_timestamp((window_start + 10000) * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
       regexp_replace(lpad(((((window_start + 10000) % 1000) + 1000) % 1000)::VARCHAR, 3, '0'), '0{1,2}$', '') ||
       chr(13) || chr(10) || body || repeat('-', 23) || chr(13) || chr(10) AS report
FROM l

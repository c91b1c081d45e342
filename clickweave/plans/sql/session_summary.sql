-- Per session: bounds, clicks, entry URL (first by ts_ms, seq), exit URL (last), distinct URLs.
WITH p AS (
  SELECT seq, user_name, url, ts_ms, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 2000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM p
)
SELECT user_name, min(ts_ms) AS session_start, max(ts_ms) + 2000 AS session_end, count(*)::BIGINT AS clicks,
       first(url ORDER BY ts_ms, seq) AS entry_url, first(url ORDER BY ts_ms DESC, seq DESC) AS exit_url,
       count(DISTINCT url)::BIGINT AS distinct_urls
FROM s GROUP BY user_name, sid

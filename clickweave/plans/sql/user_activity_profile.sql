-- Per user: clicks, distinct URLs, first and last ts_ms, sessions (2000 ms gap), most clicked URL.
WITH v AS (SELECT seq, user_name, url, ts_ms FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev FROM v),
u AS (SELECT user_name, url, count(*) AS n FROM v GROUP BY 1, 2)
SELECT p.user_name, count(*)::BIGINT AS clicks, count(DISTINCT p.url)::BIGINT AS distinct_urls,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       sum(CASE WHEN prev IS NULL OR ts_ms - prev > 2000 THEN 1 ELSE 0 END)::BIGINT AS sessions,
       (SELECT first(url ORDER BY n DESC, url) FROM u WHERE u.user_name = p.user_name) AS top_url
FROM p GROUP BY p.user_name

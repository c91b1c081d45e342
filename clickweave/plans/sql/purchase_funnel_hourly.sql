-- Per hour, users with a click on ./home, then one on ./cart, then one on ./pay, in order of time and seq.
WITH v AS (
  SELECT seq, user_name, url, ts_ms, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_start
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), one AS (
  SELECT user_name, window_start, min((ts_ms, seq)) AS at FROM v WHERE url = './home' GROUP BY 1, 2
), two AS (
  SELECT v.user_name, v.window_start, min((ts_ms, seq)) AS at
  FROM v JOIN one USING (user_name, window_start) WHERE url = './cart' AND (ts_ms, seq) > one.at GROUP BY 1, 2
), three AS (
  SELECT v.user_name, v.window_start, min((ts_ms, seq)) AS at
  FROM v JOIN two USING (user_name, window_start) WHERE url = './pay' AND (ts_ms, seq) > two.at GROUP BY 1, 2
), reached AS (
  SELECT window_start, 1 AS step FROM one UNION ALL SELECT window_start, 2 FROM two UNION ALL SELECT window_start, 3 FROM three
), steps AS (
  SELECT w.window_start, s.step, s.page, count(r.step)::BIGINT AS users
  FROM (SELECT DISTINCT window_start FROM v) w
  CROSS JOIN (VALUES (1, './home'), (2, './cart'), (3, './pay')) s(step, page)
  LEFT JOIN reached r ON r.window_start = w.window_start AND r.step = s.step
  GROUP BY ALL
)
SELECT window_start, window_start + 3600000 AS window_end, step, page, users,
       users / nullif(max(users) FILTER (step = 1) OVER (PARTITION BY window_start), 0) AS rate
FROM steps

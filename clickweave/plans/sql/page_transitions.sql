-- Each click of a user and the next one at most 2 s later; clicks equal in user, page and time count once.
WITH c AS (
  SELECT user_name, url, ts_ms, min(seq) AS seq FROM click_events
  WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2, 3
), n AS (
  SELECT url AS from_url, ts_ms, lead(url) OVER w AS to_url, lead(ts_ms) OVER w AS next_ms
  FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)
), p AS (
  SELECT from_url, to_url, count(*)::BIGINT AS transitions FROM n WHERE next_ms - ts_ms <= 2000 GROUP BY 1, 2
)
SELECT from_url, to_url, transitions, transitions / sum(transitions) OVER (PARTITION BY from_url) AS share FROM p

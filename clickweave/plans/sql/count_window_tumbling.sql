-- One row per complete group of 10 clicks of a user, numbered in seq order.
WITH n AS (
  SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS k
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT user_name, ((k - 1) // 10 + 1)::BIGINT AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*)::BIGINT AS clicks
FROM n GROUP BY user_name, (k - 1) // 10 HAVING count(*) = 10

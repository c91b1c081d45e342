-- On every 2nd click of a user, the last 10 clicks (fewer at the start).
WITH n AS (
  SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS k,
         first_value(seq) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS f
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT user_name, k::BIGINT AS end_no, least(k, 10)::BIGINT AS clicks, f AS first_seq, seq AS last_seq
FROM n WHERE k % 2 = 0

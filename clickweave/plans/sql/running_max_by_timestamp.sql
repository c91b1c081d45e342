-- After each valid click, the user's click with the largest ts_ms so far; the smaller seq wins a tie.
WITH b AS (
  SELECT seq, user_name,
         max({'ts': ts_ms, 'neg': -seq, 'seq': seq, 'url': url})
           OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT seq, user_name, best.seq AS best_seq, best.url AS url, best.ts AS ts_ms FROM b

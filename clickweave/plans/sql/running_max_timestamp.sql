-- After each valid click, the user's highest ts_ms so far and the URL of the user's first click.
SELECT seq, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY seq) AS url,
       max(ts_ms) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_ts_ms
FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL

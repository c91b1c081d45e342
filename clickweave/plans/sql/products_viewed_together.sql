-- Different products of one session, each pair once for each session.
WITH clicks AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS pause
    FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), sessions AS (
    SELECT *, count(*) FILTER (pause > 2000) OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS session FROM clicks
), views AS (
    SELECT DISTINCT user_name, session, split_part(substr(url, 11), '&', 1) AS product FROM sessions WHERE starts_with(url, './prod?id=')
), pairs AS (
    SELECT a.product, b.product AS other_product, count(*) AS sessions
    FROM views a JOIN views b USING (user_name, session) WHERE a.product <> b.product GROUP BY 1, 2
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY sessions DESC, other_product) AS rnk, other_product, sessions
FROM pairs QUALIFY rnk <= 10

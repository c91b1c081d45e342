-- Each cart is decided by the first click whose watermark reaches its due time, from the clicks up to then.
WITH clicks AS (
    SELECT seq, user_name, url, ts_ms, max(ts_ms) OVER (ORDER BY seq) - 2001 AS watermark
    FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), levels AS (
    SELECT watermark, min(seq) AS seq FROM clicks GROUP BY watermark
), asked AS (
    SELECT user_name, ts_ms AS cart_ms, ts_ms + 1800000 AS due_ms, min(seq) AS first_seq FROM clicks WHERE url = './cart' GROUP BY ALL
), decided AS (
    SELECT a.*, l.seq FROM asked a ASOF LEFT JOIN levels l ON a.due_ms <= l.watermark
)
SELECT user_name, cart_ms, due_ms, seq FROM decided d
WHERE (seq IS NULL OR first_seq <= seq) AND NOT EXISTS (
    SELECT 1 FROM clicks c WHERE c.user_name = d.user_name AND c.ts_ms <= d.due_ms AND (d.seq IS NULL OR c.seq <= d.seq)
        AND ((c.url = './pay' AND c.ts_ms >= d.cart_ms) OR (c.url = './cart' AND c.ts_ms > d.cart_ms)))

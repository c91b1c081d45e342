-- Click echoes with the watermark before them, and per (user, ts_ms + 10 s) a timer firing at the
-- first click at or after its first request whose watermark (running max - 2001) reaches it.
WITH m AS (
  SELECT seq, user_name, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm_before,
         max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 2001 AS wm_after
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), t AS (
  SELECT user_name, ts_ms + 10000 AS time_ms, min(seq) AS req_seq FROM m GROUP BY 1, 2
), f AS (
  SELECT t.user_name, t.time_ms, min(m.seq) AS fire_seq
  FROM t LEFT JOIN m ON m.seq >= t.req_seq AND m.wm_after >= t.time_ms
  GROUP BY 1, 2
)
SELECT 'click' AS kind, user_name, ts_ms AS time_ms, wm_before AS watermark_ms, seq FROM m
UNION ALL
SELECT 'timer', f.user_name, f.time_ms, m.wm_after, f.fire_seq FROM f LEFT JOIN m ON m.seq = f.fire_seq

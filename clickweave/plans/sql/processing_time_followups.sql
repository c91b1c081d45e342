-- Click echoes at their arrival time (ms) and one timer per (user, arrival + 10 s).
WITH c AS (SELECT seq, user_name, epoch_us(ingest_ts) // 1000 AS time_ms FROM click_events WHERE user_name IS NOT NULL)
SELECT 'click' AS kind, user_name, time_ms, seq FROM c
UNION ALL
SELECT DISTINCT 'timer', user_name, time_ms + 10000, NULL::BIGINT FROM c

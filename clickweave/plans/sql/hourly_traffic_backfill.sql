-- All clicks in one run; revisions are the different hours of arrival.
SELECT ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS hour_start, count(*) AS clicks, count(DISTINCT user_name) AS users,
    count(DISTINCT floor(epoch(ingest_ts) / 3600)) AS revisions
FROM click_events
WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY 1

-- Each different click once, with its copies in the collector's table, the log files and the topic.
WITH sent AS (
  SELECT 'log' AS source, value FROM click_log_lines
  UNION ALL
  SELECT 'topic', record_value FROM topic_records WHERE topic = 'clicks'
), p AS (
  SELECT source, string_split(regexp_replace(value, ',+$', ''), ',') AS pieces FROM sent
), q AS (
  SELECT source, len(pieces) AS n, list_transform(pieces, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS x FROM p
), every AS (
  SELECT source, x[1] AS user_name, x[2] AS url, TRY_CAST(x[3] AS BIGINT) AS ts_ms FROM q
  WHERE n >= 3 AND regexp_full_match(x[3], '[+-]?[0-9]+') AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT 'collector', regexp_replace(user_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ts_ms
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT user_name, url, ts_ms,
       count(*) FILTER (source = 'collector') AS collector_copies,
       count(*) FILTER (source = 'log') AS log_copies,
       count(*) FILTER (source = 'topic') AS topic_copies
FROM every GROUP BY 1, 2, 3

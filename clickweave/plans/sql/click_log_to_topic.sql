-- Good records of topic clicks rendered as Event text.
WITH p AS (
  SELECT *, string_split(regexp_replace(record_value, ',+$', ''), ',') AS pieces FROM topic_records WHERE topic = 'clicks' AND record_value IS NOT NULL
), q AS (
  SELECT *,
    regexp_replace(pieces[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p1,
    regexp_replace(pieces[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p2,
    regexp_replace(pieces[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p3
  FROM p
), ok AS (
  SELECT *, p1 AS user_name, p2 AS url, TRY_CAST(p3 AS BIGINT) AS ts_ms FROM q
  WHERE len(pieces) >= 3 AND regexp_full_match(p3, '[+-]?[0-9]+') AND TRY_CAST(p3 AS BIGINT) IS NOT NULL
)
SELECT topic_partition, record_offset,
       'Event{user=''' || user_name || ''', url=''' || url || ''', timestamp=' || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.' || regexp_replace(lpad((((ts_ms % 1000) + 1000) % 1000)::VARCHAR, 3, '0'), '0{1,2}$', '') || '}' AS value FROM ok

-- Top 2 URLs per 10 s window sliding by 5 s from the good records of topic clicks, taken in arrival
-- order (append time, partition, offset); a record is kept in the windows whose end - 1 is above the
-- watermark before it (largest earlier ts_ms - 1).
WITH p AS (
  SELECT *, string_split(regexp_replace(record_value, ',+$', ''), ',') AS pieces
  FROM topic_records WHERE topic = 'clicks' AND record_value IS NOT NULL
), q AS (
  SELECT *,
    regexp_replace(pieces[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p1,
    regexp_replace(pieces[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p2,
    regexp_replace(pieces[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p3
  FROM p
), ok AS (
  SELECT append_ts, topic_partition, record_offset, p1 AS user_name, p2 AS url, TRY_CAST(p3 AS BIGINT) AS ts_ms FROM q
  WHERE len(pieces) >= 3 AND regexp_full_match(p3, '[+-]?[0-9]+') AND TRY_CAST(p3 AS BIGINT) IS NOT NULL
), c AS (
  SELECT url, ts_ms,
         max(ts_ms) OVER (ORDER BY append_ts, topic_partition, record_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM ok
), w AS (
  SELECT url, wm, ts_ms - (((ts_ms % 5000) + 5000) % 5000) - k * 5000 AS window_start FROM c, range(2) t(k)
), n AS (
  SELECT window_start, url, count(*)::BIGINT AS cnt FROM w WHERE wm IS NULL OR wm < window_start + 9999 GROUP BY 1, 2
), r AS (
  SELECT window_start, window_start + 10000 AS window_end,
         row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url)::INTEGER AS rnk, url, cnt
  FROM n
)
SELECT * FROM r WHERE rnk <= 2

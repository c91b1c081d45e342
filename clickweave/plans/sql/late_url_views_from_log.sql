-- The late-data counts of late_url_views over clicks parsed from log lines (seq = line_id).
WITH p AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS pieces FROM click_log_lines
), q AS (
  SELECT *,
    regexp_replace(pieces[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p1,
    regexp_replace(pieces[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p2,
    regexp_replace(pieces[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p3
  FROM p
), ok AS (
  SELECT *, p1 AS user_name, p2 AS url, TRY_CAST(p3 AS BIGINT) AS ts_ms FROM q
  WHERE len(pieces) >= 3 AND regexp_full_match(p3, '[+-]?[0-9]+') AND TRY_CAST(p3 AS BIGINT) IS NOT NULL
),
w AS (
  SELECT line_id AS seq, url, ts_ms, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start,
         max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM ok
), c AS (
  SELECT *, window_start + 10000 AS window_end,
         CASE WHEN wm IS NULL OR wm < window_start + 9999 THEN 'on_time'
              WHEN wm < window_start + 9999 + 60000 THEN 'late_update' ELSE 'too_late' END AS status
  FROM w
)
SELECT url, window_start, window_end, count(*)::BIGINT AS cnt, false AS is_update
FROM c WHERE status = 'on_time' GROUP BY 1, 2, 3
UNION ALL
SELECT l.url, l.window_start, l.window_end,
       (coalesce((SELECT count(*) FROM c o WHERE o.status = 'on_time' AND o.url = l.url AND o.window_start = l.window_start), 0)
        + row_number() OVER (PARTITION BY l.url, l.window_start ORDER BY l.seq))::BIGINT AS cnt,
       true AS is_update
FROM c l WHERE l.status = 'late_update'

-- Good log lines as clicks: comma split, trailing empty pieces dropped, three pieces, trimmed, signed bigint.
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
)
SELECT line_id AS seq, user_name, url, ts_ms FROM ok

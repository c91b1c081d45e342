-- One row per token, in (line_id, position) order, with its word's count so far.
WITH a AS (SELECT line_id, CASE WHEN value <> '' AND regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks FROM text_lines),
t AS (SELECT line_id, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS word FROM a)
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos)::BIGINT AS running_cnt FROM t

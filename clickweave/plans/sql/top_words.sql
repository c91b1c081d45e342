-- The 10 most frequent words (ties: smaller word first).
WITH t AS (SELECT unnest(CASE WHEN value <> '' AND regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word FROM text_lines),
c AS (SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word),
r AS (SELECT row_number() OVER (ORDER BY cnt DESC, word)::INTEGER AS rnk, word, cnt FROM c)
SELECT * FROM r WHERE rnk <= 10

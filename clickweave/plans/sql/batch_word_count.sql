-- Words split at every single space, trailing empty tokens dropped; count per word.
WITH t AS (SELECT unnest(CASE WHEN value <> '' AND regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word FROM text_lines)
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word

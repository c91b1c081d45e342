-- The hash after merging the click batch: batch users get their last URL, others keep theirs.
WITH b AS (
  SELECT user_name AS field, arg_max(url, seq) AS value
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY 1
)
SELECT field, value FROM b
UNION ALL
SELECT field, value FROM last_url_hash h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.field = h.field)

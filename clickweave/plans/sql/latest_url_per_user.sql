-- The user-to-last-URL hash after all clicks: the URL of each user's largest seq.
SELECT user_name AS field, arg_max(url, seq) AS value
FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY 1

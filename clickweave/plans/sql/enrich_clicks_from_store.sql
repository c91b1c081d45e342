-- Each click with the value that the hash has for exactly its user.
SELECT seq, user_name, url, field IS NOT NULL AS known, value AS last_url
FROM click_events LEFT JOIN last_url_hash ON field = user_name

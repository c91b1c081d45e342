-- The user for Tom's clicks; user, URL and ts_ms text for Rot's; nothing for the rest.
SELECT seq, 0 AS pos, user_name AS value FROM click_events WHERE user_name = 'Tom'
UNION ALL
SELECT seq, k::INTEGER, [user_name, url, ts_ms::VARCHAR][k + 1]
FROM click_events, range(3) t(k) WHERE user_name = 'Rot' AND user_name <> 'Tom'

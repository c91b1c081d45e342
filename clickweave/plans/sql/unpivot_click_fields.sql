-- Three rows per click: user, URL, ts_ms as text.
SELECT seq, k::INTEGER AS pos, [user_name, url, ts_ms::VARCHAR][k + 1] AS value
FROM click_events, range(3) t(k)

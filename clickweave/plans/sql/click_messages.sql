-- user + 'click' + url for Rot's clicks; a null URL renders as null.
SELECT seq, user_name || 'click' || coalesce(url, 'null') AS message FROM click_events WHERE user_name = 'Rot'

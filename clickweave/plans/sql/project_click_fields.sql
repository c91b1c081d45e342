-- Every click, nulls and repeats included, with a constant one.
SELECT seq, user_name, url, 1::BIGINT AS one FROM click_events

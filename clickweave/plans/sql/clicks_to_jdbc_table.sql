-- The appended SQL table: (user, url) of every click.
SELECT user_name, url FROM click_events

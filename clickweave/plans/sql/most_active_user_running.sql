-- After each valid click, the user with the most clicks so far; a tie goes to the later click.
WITH c AS (
  SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS cnt
  FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), l AS (
  SELECT seq, max({'cnt': cnt, 'seq': seq, 'user': user_name}) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS lead
  FROM c
)
SELECT seq, lead.user AS leader_user, lead.cnt::BIGINT AS leader_cnt FROM l

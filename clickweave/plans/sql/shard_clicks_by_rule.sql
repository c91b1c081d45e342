-- Shard = seq mod 2, non-negative.
SELECT seq, (((seq % 2) + 2) % 2)::INTEGER AS shard FROM click_events

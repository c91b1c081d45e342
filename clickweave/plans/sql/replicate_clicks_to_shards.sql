-- Every click once in each of 4 shards.
SELECT seq, k::INTEGER AS shard FROM click_events, range(4) t(k)

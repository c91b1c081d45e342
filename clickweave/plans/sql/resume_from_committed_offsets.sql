-- Records a group reads on restart: from its latest usable commit, else from the end.
WITH b AS (
  SELECT topic_partition, min(record_offset) AS lo, max(record_offset) AS hi
  FROM topic_records WHERE topic = 'clicks' GROUP BY 1
), c AS (
  SELECT topic_partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS committed
  FROM offset_commits WHERE group_id = 'consumer-group' AND topic = 'clicks' GROUP BY 1
), p AS (
  SELECT b.topic_partition,
         CASE WHEN committed IS NOT NULL AND committed >= lo AND committed <= hi + 1 THEN committed ELSE hi + 1 END AS pos
  FROM b LEFT JOIN c USING (topic_partition)
)
SELECT r.topic_partition, r.record_offset, r.record_value
FROM topic_records r JOIN p USING (topic_partition)
WHERE r.topic = 'clicks' AND r.record_offset >= p.pos

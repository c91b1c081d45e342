-- The end of a partition when a group committed: one more than the largest offset appended by then.
WITH commits AS (
    SELECT DISTINCT group_id, topic_partition, commit_ts, committed_offset FROM offset_commits WHERE topic = 'clicks'
), ends AS (
    SELECT c.*, (SELECT max(r.record_offset) + 1 FROM topic_records r
        WHERE r.topic = 'clicks' AND r.topic_partition = c.topic_partition AND r.append_ts <= c.commit_ts) AS end_offset
    FROM commits c
)
SELECT *, CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - committed_offset, 0) END AS lag FROM ends

-- The records at or above each group's last commit, in every partition of the topics it reads.
WITH latest AS (
    SELECT group_name, topic, partition_no, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, commit_id DESC
    ) = 1
)
SELECT
    group_name,
    topic,
    partition_no,
    next_offset,
    count(*) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS backlog,
    make_timestamp(
        min(epoch_us(received_at)) FILTER (next_offset IS NULL OR offset_no >= next_offset)
    ) AS oldest_waiting
FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
JOIN source_messages USING (topic)
LEFT JOIN latest USING (group_name, topic, partition_no)
GROUP BY group_name, topic, partition_no, next_offset

-- The commits below the position before them, with the records between the two offsets.
WITH in_effect AS (
    SELECT *
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no, committed_at ORDER BY commit_id DESC
    ) = 1
),
moved_back AS (
    SELECT
        *,
        lag(next_offset) OVER (
            PARTITION BY group_name, topic, partition_no ORDER BY committed_at
        ) AS previous_offset
    FROM in_effect
    QUALIFY next_offset < previous_offset
)
SELECT
    commit_id,
    group_name,
    topic,
    partition_no,
    make_timestamp(epoch_us(committed_at)) AS committed_at,
    previous_offset,
    next_offset,
    (
        SELECT count(*)
        FROM source_messages AS record
        WHERE record.topic = moved_back.topic
            AND record.partition_no = moved_back.partition_no
            AND record.offset_no >= next_offset
            AND record.offset_no < previous_offset
    ) AS reread
FROM moved_back

-- Each partition's load, offset gaps and heaviest key.
WITH loads AS (
    SELECT
        topic,
        partition_no,
        count(*) AS records,
        CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes,
        max(offset_no) - min(offset_no) + 1 - count(DISTINCT offset_no) AS missing_offsets
    FROM source_messages
    GROUP BY topic, partition_no
),
heaviest AS (
    SELECT topic, partition_no, record_key, count(*) AS key_records
    FROM source_messages
    WHERE record_key IS NOT NULL
    GROUP BY topic, partition_no, record_key
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_no ORDER BY count(*) DESC, record_key
    ) = 1
)
SELECT
    topic,
    partition_no,
    records,
    payload_bytes,
    records / avg(records) OVER (PARTITION BY topic) AS load_ratio,
    missing_offsets,
    record_key AS top_key,
    coalesce(key_records, 0) AS top_key_records
FROM loads
LEFT JOIN heaviest USING (topic, partition_no)

-- The pauses of more than half an hour between two arrivals in a topic.
WITH pauses AS (
    SELECT
        topic,
        lag(epoch_us(received_at)) OVER (PARTITION BY topic ORDER BY received_at) AS began,
        epoch_us(received_at) AS ended
    FROM source_messages
)
SELECT
    topic,
    make_timestamp(began) AS silent_from,
    make_timestamp(ended) AS silent_until,
    (ended - began) / 1000000 AS silent_seconds
FROM pauses
WHERE ended - began > 1800000000

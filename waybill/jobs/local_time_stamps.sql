-- The stamps of a worker in New York.
SELECT
    record_id,
    replace(
        strftime(timezone('America/New_York', received_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''
    ) AS processed_at,
    CAST(floor(epoch_us(received_at) / 1000) AS BIGINT) AS processing_timestamp
FROM source_messages

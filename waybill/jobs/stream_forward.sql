-- Forwarding copies one topic's payloads as they came.
SELECT record_id, 'topic-b' AS sink_topic, payload
FROM source_messages
WHERE topic = 'topic-a'

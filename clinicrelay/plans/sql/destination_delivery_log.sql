SELECT topic, row_number() OVER arrival - 1 AS log_position,
    source_topic, msg_partition, msg_offset,
    message_time, coalesce(message_time < max(message_time) OVER arrival, false) AS is_overtaken
FROM (
    SELECT DISTINCT topic, received_at, source_topic, msg_partition, msg_offset, message_time
    FROM routed_rows
)
WINDOW arrival AS (PARTITION BY topic ORDER BY received_at, source_topic, msg_partition, msg_offset)

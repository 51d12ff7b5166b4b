SELECT source_topic, msg_partition, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER offsets - 1 AS last_missing, last_missing - msg_offset AS missing_offsets,
    received_at AS received_before, lead(received_at) OVER offsets AS received_after
FROM stored_messages
WINDOW offsets AS (PARTITION BY source_topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0

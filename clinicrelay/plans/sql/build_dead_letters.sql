SELECT source_topic, msg_partition, msg_offset, reason, error_text, msg_value AS original,
    delivered_value AS letter
FROM routing_decisions
WHERE reason IS NOT NULL

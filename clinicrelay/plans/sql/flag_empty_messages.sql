SELECT source_topic, msg_partition, msg_offset, status = 'empty_message' AS is_empty
FROM routing_decisions

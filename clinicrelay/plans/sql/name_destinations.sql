SELECT source_topic, msg_partition, msg_offset, code, destination AS topic
FROM routing_decisions
WHERE code IS NOT NULL

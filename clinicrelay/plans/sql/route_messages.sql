SELECT source_topic, msg_partition, msg_offset, topic, topic AS msg_key,
    delivered_value AS msg_value, reason
FROM routing_decisions

SELECT source_topic, msg_partition, msg_offset, topic, topic AS msg_key,
    delivered_value AS msg_value, reason,
    if(received_at < TIMESTAMP '2023-12-01', 1, 2) AS run_number
FROM routing_decisions

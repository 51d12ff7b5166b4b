SELECT source_topic, msg_partition, msg_offset, topic, topic AS msg_key, msg_value
FROM routed_rows

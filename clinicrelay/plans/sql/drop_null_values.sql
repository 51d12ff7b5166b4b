SELECT source_topic, msg_partition, msg_offset, msg_key, msg_value
FROM stored_messages
WHERE feed <> 'dispensations' AND msg_value IS NOT NULL

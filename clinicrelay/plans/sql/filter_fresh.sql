SELECT source_topic, msg_partition, msg_offset, message_id, message_time
FROM typed_dispensations
WHERE status = 'ok' AND message_time >= TIMESTAMP '2024-02-29'

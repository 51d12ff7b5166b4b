SELECT source_topic, msg_partition, msg_offset, if(status = 'ok', message_id, NULL) AS message_id,
    reason
FROM typed_dispensations

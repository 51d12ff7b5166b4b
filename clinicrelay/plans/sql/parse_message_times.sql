SELECT source_topic, msg_partition, msg_offset, header_timestamp AS raw_time,
    coalesce(header_fault, 'ok') AS status, message_time
FROM typed_dispensations d
WHERE d.status = 'ok'

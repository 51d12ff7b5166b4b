SELECT source_topic, msg_partition, msg_offset, status = 'ok' AS has_header,
    coalesce(header_fault = 'bad_timestamp', true) AS has_header_time
FROM typed_dispensations
WHERE status <> 'parse_error'

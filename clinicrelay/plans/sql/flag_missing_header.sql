SELECT source_topic, msg_partition, msg_offset, status <> 'ok' AS is_missing_header
FROM routing_decisions
WHERE status NOT IN ('empty_message', 'parse_error')

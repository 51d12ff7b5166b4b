SELECT source_topic, msg_partition, msg_offset, message_id,
    reason IS NOT DISTINCT FROM 'missing_code' AS is_missing_code
FROM routing_decisions
WHERE status = 'ok'

SELECT source_topic, msg_partition, msg_offset, message_id, hmis_code AS raw_code, code,
    reason IS NULL AS is_routed
FROM routing_decisions
WHERE code <> hmis_code

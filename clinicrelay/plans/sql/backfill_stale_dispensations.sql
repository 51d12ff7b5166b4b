SELECT message_id, source_topic, msg_partition, msg_offset, msg_key, msg_value,
    (epoch_us(received_at) - epoch_us(message_time)) // 3600000000 AS age_hours
FROM (
    SELECT * FROM typed_dispensations
    QUALIFY NOT bool_or(reason IS NULL) OVER (PARTITION BY message_id)
)
WHERE reason = 'stale' AND drug_fault IS NULL AND regexp_matches(message_id, '[^\x00-\x20]')
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY received_at, source_topic, msg_partition, msg_offset
) = 1

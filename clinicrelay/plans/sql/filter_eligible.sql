SELECT source_topic, msg_partition, msg_offset, 'dispensations-prime' AS topic, msg_key, msg_value
FROM typed_dispensations
WHERE header_fault IS NULL AND drug_fault IS NULL AND message_time >= TIMESTAMP '2024-02-29'

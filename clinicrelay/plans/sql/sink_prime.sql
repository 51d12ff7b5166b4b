SELECT source_topic, msg_partition, msg_offset, 'dispensations-prime' AS topic, msg_key, msg_value
FROM typed_dispensations
WHERE reason IS NULL

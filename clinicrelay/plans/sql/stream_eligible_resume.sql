SELECT source_topic, msg_partition, msg_offset, 'dispensations-prime' AS topic, msg_key, msg_value,
    if(received_at < TIMESTAMP '2024-02-01', 1, 2) AS run_number
FROM typed_dispensations
WHERE reason IS NULL AND (run_number = 1 OR message_time >= TIMESTAMP '2024-02-07 12:00:00')

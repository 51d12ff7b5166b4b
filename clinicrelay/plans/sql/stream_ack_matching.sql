SELECT DISTINCT d.source_topic, d.msg_partition, d.msg_offset, a.source_topic AS ack_topic,
    a.msg_partition AS ack_partition, a.msg_offset AS ack_offset, d.message_id,
    (epoch_us(a.received_at) - epoch_us(d.received_at)) // 1000000 AS wait_seconds,
    a.texts['status'] AS status
FROM typed_dispensations d
JOIN routed_rows a ON a.texts['originalMessageId'] = d.message_id
WHERE d.reason IS NULL AND a.feed = 'acks'
    AND a.received_at BETWEEN d.received_at AND d.received_at + INTERVAL 24 HOURS

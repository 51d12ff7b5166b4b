SELECT topic AS source_topic, msg_partition, msg_offset, received_at, msg_key, msg_value,
    coalesce(len(headers), 0)::INT AS header_count
FROM dispensations
WHERE topic = 'dispensations'

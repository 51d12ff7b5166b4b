SELECT source_topic, msg_partition, msg_offset, received_at, msg_key, msg_value,
    coalesce(len(headers), 0)::INT AS header_count
FROM stored_messages
WHERE feed <> 'dispensations'
    AND regexp_full_match(source_topic, '(dfz-)?(prescriptions|patient-profiles|dispensation-acks)')

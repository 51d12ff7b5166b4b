SELECT source_topic, msg_partition, msg_offset, received_at, received_at::DATE AS received_on,
    msg_key, msg_value, len(headers)::INT AS header_count
FROM stored_messages
WHERE regexp_full_match(
    source_topic, 'dispensations|(dfz-)?(prescriptions|patient-profiles|dispensation-acks)'
)

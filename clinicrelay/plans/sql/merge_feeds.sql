SELECT source_topic, msg_partition, msg_offset, regexp_replace(source_topic, '^dfz-', '') AS feed,
    source_topic LIKE 'dfz-%' AS is_twin, msg_key, msg_value
FROM stored_messages m
WHERE m.feed <> 'dispensations'

WITH stored AS (
    SELECT source_topic, msg_partition, msg_offset, msg_value, count(*) AS copies
    FROM stored_messages
    GROUP BY ALL
)
SELECT source_topic, msg_partition, sum(copies)::BIGINT AS stored_rows, count(*) AS records,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - records AS missing_offsets,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) / avg(count(*)) OVER (PARTITION BY source_topic) AS load_ratio
FROM stored
GROUP BY source_topic, msg_partition

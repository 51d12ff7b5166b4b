-- The first dispensation of each message id.
SELECT *
FROM dispensation_facts
WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY received_at, source_topic, msg_partition, msg_offset
) = 1

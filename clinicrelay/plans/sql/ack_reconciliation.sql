WITH sent AS (
    SELECT message_id, min(received_at) AS forwarded_at
    FROM typed_dispensations
    WHERE reason IS NULL AND regexp_matches(message_id, '[^\x00-\x20]')
    GROUP BY message_id
), answered AS (
    SELECT texts['originalMessageId'] AS message_id, min(received_at) AS first_ack_at,
        count(DISTINCT (source_topic, msg_partition, msg_offset)) AS answers,
        last(texts['status'] ORDER BY received_at, source_topic, msg_partition, msg_offset)
            AS last_status
    FROM routed_rows
    WHERE feed = 'acks' AND texts['originalMessageId'] IS NOT NULL
    GROUP BY 1
)
SELECT message_id,
    CASE
        WHEN answers IS NULL THEN 'unanswered'
        WHEN forwarded_at IS NULL THEN 'unexpected'
        ELSE 'answered'
    END AS outcome,
    forwarded_at, first_ack_at, coalesce(answers, 0) AS acks, last_status
FROM sent FULL JOIN answered USING (message_id)

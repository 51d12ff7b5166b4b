SELECT message_id, count(*) AS sends, count(DISTINCT source_topic) AS feeds,
    count(DISTINCT msg_value) AS variants, variants > 1 AS is_conflict,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM (
    SELECT DISTINCT message_id, source_topic, msg_partition, msg_offset, received_at, msg_value
    FROM headed_messages
    WHERE feed <> 'letters' AND regexp_matches(message_id, '[^\x00-\x20]')
)
GROUP BY message_id
HAVING sends > 1

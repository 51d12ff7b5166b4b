SELECT topic, count(*) AS messages, count(DISTINCT source_topic) AS feeds,
    sum(strlen(msg_value))::BIGINT AS value_bytes, max(strlen(msg_value)) AS largest_bytes,
    min(received_at) AS first_received, max(received_at) AS last_received,
    count(*) / sum(count(*)) OVER () AS traffic_share
FROM routed_rows
GROUP BY topic

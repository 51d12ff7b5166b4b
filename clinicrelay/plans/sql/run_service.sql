SELECT source_topic, topic, count(*) AS messages,
    sum(strlen(delivered_value))::BIGINT AS value_bytes
FROM service_deliveries
GROUP BY ALL

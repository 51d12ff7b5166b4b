SELECT if(received_at < TIMESTAMP '2023-12-01', 1, 2) AS run_number, source_topic,
    count(*) AS messages, sum(strlen(delivered_value))::BIGINT AS value_bytes
FROM service_deliveries
GROUP BY ALL

SELECT topic, count(*) FILTER (is_expired) AS expired, count(*) FILTER (NOT is_expired) AS messages,
    coalesce(sum(strlen(delivered_value)) FILTER (NOT is_expired), 0)::BIGINT AS value_bytes,
    min(received_at) FILTER (NOT is_expired) AS oldest_received
FROM (
    SELECT *, received_at < TIMESTAMP '2024-02-01' - INTERVAL 90 DAYS AS is_expired
    FROM service_deliveries
)
GROUP BY topic

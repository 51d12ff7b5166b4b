SELECT date_trunc('hour', received_at) AS hour_start, source_topic,
    coalesce(reason, 'routed') AS outcome, count(*) AS messages,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM routing_decisions
GROUP BY ALL

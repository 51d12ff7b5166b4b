SELECT source_topic, coalesce(reason, 'routed') AS outcome, count(*) AS messages,
    count(DISTINCT topic) AS destinations
FROM routing_decisions
GROUP BY ALL

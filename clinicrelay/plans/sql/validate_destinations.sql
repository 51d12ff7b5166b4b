SELECT destination AS topic, length(destination)::INT AS name_length, reason IS NULL AS is_valid,
    count(*) AS messages
FROM routing_decisions
WHERE code IS NOT NULL
GROUP BY ALL

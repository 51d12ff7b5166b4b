SELECT hmis_code AS raw_code, code, destination AS topic, reason IS NULL AS is_valid,
    count(*) AS messages
FROM routing_decisions
WHERE status = 'ok' AND reason IS DISTINCT FROM 'missing_code'
GROUP BY ALL

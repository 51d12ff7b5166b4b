WITH pauses AS (
    SELECT topic, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY topic ORDER BY received_at) AS silent_until
    FROM routed_rows
), measured AS (
    SELECT *, epoch_us(coalesce(silent_until, (SELECT max(received_at) FROM routing_decisions)))
        - epoch_us(silent_from) AS micros
    FROM pauses
)
SELECT topic, silent_from, silent_until, micros // 3600000000 AS silent_hours
FROM measured
WHERE micros > 72 * 3600000000

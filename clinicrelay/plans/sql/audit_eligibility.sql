WITH judged AS (
    SELECT unnest([true, false]) AS is_on_arrival,
        unnest([
            reason,
            coalesce(header_fault, if(message_time < TIMESTAMP '2024-02-29', 'stale', drug_fault))
        ]) AS verdict
    FROM typed_dispensations
)
SELECT coalesce(verdict, 'forwarded') AS outcome, count(*) FILTER (is_on_arrival) AS on_arrival,
    count(*) FILTER (NOT is_on_arrival) AS on_replay
FROM judged
GROUP BY ALL

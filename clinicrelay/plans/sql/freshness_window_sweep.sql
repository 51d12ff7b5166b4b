WITH judged AS (
    SELECT max_age_hours, msg_offset, coalesce(
        header_fault, if(message_time < received_at - to_hours(max_age_hours), 'stale', drug_fault)
    ) AS verdict
    FROM (SELECT unnest([1, 6, 12, 24, 48, 72, 168, 720]) AS max_age_hours)
    LEFT JOIN typed_dispensations ON true
)
SELECT max_age_hours, count(msg_offset) FILTER (verdict IS NULL) AS forwarded,
    count(*) FILTER (verdict = 'stale') AS stale,
    count(*) FILTER (verdict <> 'stale') AS otherwise_dropped
FROM judged
GROUP BY ALL

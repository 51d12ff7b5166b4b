SELECT code AS facility_code, count(*) AS messages, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 86400) AS over_one_day,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_lag,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_lag, max(delay) AS max_lag
FROM (
    SELECT code, date_diff('second', message_time, date_trunc('second', received_at)) AS delay
    FROM typed_dispensations
    WHERE header_fault IS NULL AND code IS NOT NULL
)
GROUP BY code

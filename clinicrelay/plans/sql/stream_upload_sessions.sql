WITH paused AS (
    SELECT msg_key AS site, received_at, reason,
        received_at > lag(received_at) OVER (PARTITION BY msg_key ORDER BY received_at)
            + INTERVAL 30 MINUTES AS follows_pause
    FROM typed_dispensations
    WHERE msg_key IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY site ORDER BY received_at) AS pauses
    FROM paused
)
SELECT site, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS messages, count(*) FILTER (reason IS NULL) AS forwarded,
    count(*) FILTER (reason = 'stale') AS stale
FROM numbered
GROUP BY site, pauses

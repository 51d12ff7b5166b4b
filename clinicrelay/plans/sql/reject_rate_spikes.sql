WITH daily AS (
    SELECT source_topic, received_at::DATE AS received_on, count(*) AS messages,
        count(reason) AS rejected
    FROM routing_decisions
    GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(b.messages), 0)::BIGINT AS baseline_messages,
        coalesce(sum(b.rejected), 0)::BIGINT AS baseline_rejected
    FROM daily d
    LEFT JOIN daily b
        ON b.source_topic = d.source_topic AND d.received_on - b.received_on BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, rejected >= 3 AND baseline_messages > 0
    AND rejected::HUGEINT * baseline_messages > 3::HUGEINT * baseline_rejected * messages
    AS is_spike
FROM compared

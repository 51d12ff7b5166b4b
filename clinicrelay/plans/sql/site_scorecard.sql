WITH reasons AS (
    SELECT coalesce(msg_key, '(none)') AS site, reason, count(*) AS n
    FROM (
        SELECT msg_key, reason FROM routing_decisions
        UNION ALL SELECT msg_key, reason FROM typed_dispensations
    )
    GROUP BY ALL
), sites AS (
    SELECT site, sum(n)::BIGINT AS messages, sum(if(reason IS NULL, 0, n))::BIGINT AS lost,
        lost / messages AS loss_rate, any_value(reason ORDER BY n DESC, reason) AS top_reason
    FROM reasons
    GROUP BY site
)
SELECT *, rank() OVER (ORDER BY loss_rate DESC) AS loss_rank FROM sites

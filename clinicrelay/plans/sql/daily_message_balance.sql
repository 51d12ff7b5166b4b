SELECT source_topic, received_at::DATE AS received_on, count(*) AS received,
    count(*) FILTER (fate = 'routed') AS routed,
    count(*) FILTER (fate = 'dead_lettered') AS dead_lettered,
    count(*) FILTER (fate = 'forwarded') AS forwarded,
    count(*) FILTER (fate = 'dropped') AS dropped
FROM (
    SELECT source_topic, received_at, if(reason IS NULL, 'routed', 'dead_lettered') AS fate
    FROM routing_decisions
    UNION ALL
    SELECT source_topic, received_at, if(reason IS NULL, 'forwarded', 'dropped')
    FROM typed_dispensations
)
GROUP BY ALL

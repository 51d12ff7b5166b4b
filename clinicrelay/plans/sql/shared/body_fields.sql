-- The top-level fields of the routed feeds other than the header.
SELECT source_topic, msg_partition, msg_offset, received_at, key AS field_name, value,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value))
    END AS json_type
FROM (
    SELECT *, unnest(map_entries(body), recursive := true)
    FROM routing_decisions
    WHERE status IN ('ok', 'missing_header')
)
WHERE key <> 'msh'

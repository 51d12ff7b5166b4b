WITH found AS (
    SELECT unnest(list_distinct([
        {'field_path': fault.path, 'found_type': CASE
            WHEN fault.found = 'VARCHAR' THEN 'string'
            WHEN fault.found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(fault.found)
        END} FOR fault IN faults
    ]), recursive := true)
    FROM typed_dispensations
)
SELECT field_path, found_type, count(*) AS messages FROM found GROUP BY ALL

WITH RECURSIVE items AS (
    SELECT DISTINCT message_id, medication_id FROM ledger_lines WHERE is_named
), total AS (
    SELECT count(DISTINCT message_id) AS all_baskets FROM items
), held AS (
    SELECT message_id, [medication_id] AS members FROM items
    UNION ALL
    SELECT message_id, grown
    FROM (
        SELECT message_id, list_append(members, medication_id) AS grown,
            count(*) OVER (PARTITION BY members, medication_id) AS holders
        FROM held JOIN items USING (message_id)
        WHERE medication_id > members[-1]
    ), total
    WHERE holders >= 3 AND holders * 500 >= all_baskets
)
SELECT array_to_string(members, '+') AS regimen, len(members)::INT AS regimen_size,
    count(*) AS baskets, count(*) / all_baskets AS support
FROM held, total
WHERE len(members) > 1
GROUP BY members, all_baskets

SELECT medication_id, count(*) AS drug_lines, sum(quantity_dispensed)::BIGINT AS quantity,
    count(*) FILTER (is_dropped) AS dropped_lines,
    sum(if(is_dropped, quantity_dispensed, 0))::BIGINT AS dropped_quantity,
    dropped_quantity / quantity AS dropped_share
FROM ledger_lines
JOIN (
    SELECT message_id, bool_and(reason IS NOT NULL) AS is_dropped
    FROM typed_dispensations
    GROUP BY ALL
) USING (message_id)
WHERE is_named AND quantity_dispensed > 0
GROUP BY medication_id

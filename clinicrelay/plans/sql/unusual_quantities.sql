WITH lines AS (
    SELECT message_id, line_number, medication_id, quantity_dispensed AS quantity
    FROM ledger_lines
    WHERE is_named
), usual AS (
    SELECT medication_id, count(*) AS positive_lines,
        list(quantity ORDER BY quantity)[(count(*) + 3) // 4] AS lower_quartile,
        list(quantity ORDER BY quantity)[(count(*) * 3 + 3) // 4] AS upper_quartile
    FROM lines
    WHERE quantity > 0
    GROUP BY medication_id
)
SELECT lines.*, lower_quartile, upper_quartile, CASE
    WHEN quantity <= 0 THEN 'not_positive'
    WHEN positive_lines >= 20 AND quantity > 4::BIGINT * upper_quartile - 3::BIGINT * lower_quartile
        THEN 'too_high'
END AS flag
FROM lines LEFT JOIN usual USING (medication_id)
WHERE flag IS NOT NULL

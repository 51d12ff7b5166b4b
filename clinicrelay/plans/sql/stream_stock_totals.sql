SELECT code AS facility_code, medication_id, count(*) AS drug_lines,
    sum(quantity_dispensed)::BIGINT AS quantity, max(message_time) AS latest_message_time
FROM (
    SELECT DISTINCT msg_value, line_number, code, medication_id, quantity_dispensed, message_time
    FROM dispensed_lines
    WHERE reason IS NULL AND code IS NOT NULL AND is_named AND quantity_dispensed > 0
)
GROUP BY ALL

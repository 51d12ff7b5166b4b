SELECT message_id, line_number, facility_code, medication_id,
    (next_visit_on - dispensed_on)::INT AS days_needed,
    quantity_dispensed / (unit_quantity_per_dose * CASE
        WHEN lower(trim(frequency, ' ')) IN ('daily', 'od') THEN 1
        WHEN lower(trim(frequency, ' ')) IN ('twice daily', 'bd') THEN 2
        WHEN lower(trim(frequency, ' ')) IN ('three times daily', 'tds', '8 hourly') THEN 3
    END) AS days_supplied
FROM ledger_lines
WHERE next_visit_on > dispensed_on AND quantity_dispensed > 0 AND unit_quantity_per_dose > 0
    AND isfinite(unit_quantity_per_dose) AND days_supplied < days_needed

WITH monthly AS (
    SELECT facility_code, medication_id, date_trunc('month', dispensed_on)::DATE AS month_start,
        count(DISTINCT message_id) AS dispensations, count(DISTINCT patient_guid) AS patients,
        sum(quantity_dispensed)::BIGINT AS quantity
    FROM ledger_lines
    WHERE facility_code IS NOT NULL AND dispensed_on IS NOT NULL
        AND is_named AND quantity_dispensed > 0
    GROUP BY ALL
)
SELECT *, sum(quantity) OVER (
    PARTITION BY facility_code, medication_id ORDER BY month_start RANGE INTERVAL 2 MONTHS PRECEDING
) / 3 AS three_month_average
FROM monthly

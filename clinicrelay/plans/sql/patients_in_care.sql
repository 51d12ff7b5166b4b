WITH standing AS (
    SELECT facility_code, due_on, last_day(first_day) AS month_end
    FROM patient_visits
    JOIN range(DATE '2023-03-01', DATE '2024-03-01', INTERVAL 1 MONTH) months(first_day)
        ON dispensed_on <= last_day(first_day)
    QUALIFY dispensed_on = max(dispensed_on) OVER (PARTITION BY patient_guid, first_day)
)
SELECT facility_code, month_end, count(*) FILTER (due_on + 28 >= month_end) AS active,
    count(*) FILTER (due_on + 28 < month_end) AS overdue,
    count(*) FILTER (due_on + 29 BETWEEN date_trunc('month', month_end) AND month_end)
        AS newly_overdue
FROM standing
WHERE facility_code IS NOT NULL AND due_on IS NOT NULL
GROUP BY facility_code, month_end

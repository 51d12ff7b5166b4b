-- One visit per patient and date, paired with the next.
WITH visits AS (
    SELECT patient_guid, dispensed_on,
        last(facility_code ORDER BY received_at, message_id) AS facility_code,
        if(max(next_visit_on) > dispensed_on, max(next_visit_on), NULL) AS due_on,
        lead(dispensed_on) OVER (PARTITION BY patient_guid ORDER BY dispensed_on) AS returned_on
    FROM ledger_entries
    WHERE patient_guid IS NOT NULL AND dispensed_on < DATE '2024-03-01'
    GROUP BY patient_guid, dispensed_on
)
SELECT *, (returned_on - due_on)::INT AS days_late,
    CASE WHEN days_late <= 28 THEN false WHEN due_on + 28 < DATE '2024-03-01' THEN true END
        AS missed
FROM visits

WITH reach AS (
    SELECT district, medication_id, count(DISTINCT patient_guid) AS patients
    FROM ledger_lines JOIN listed_facilities ON code = facility_code
    WHERE is_named AND patient_guid IS NOT NULL AND district IS NOT NULL
    GROUP BY ALL
)
SELECT district,
    row_number() OVER (PARTITION BY district ORDER BY patients DESC, medication_id)::INT
        AS district_rank,
    medication_id, drug_name, patients
FROM reach LEFT JOIN medications USING (medication_id)
QUALIFY district_rank <= 5

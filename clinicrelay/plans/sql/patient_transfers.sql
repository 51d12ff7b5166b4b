WITH steps AS (
    SELECT patient_guid, facility_code AS from_code, list(facility_code) OVER (
        PARTITION BY patient_guid ORDER BY dispensed_on
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS later_codes
    FROM patient_visits
    WHERE facility_code IS NOT NULL
)
SELECT from_code, later_codes[1] AS to_code, count(*) AS moves,
    count(DISTINCT patient_guid) AS patients,
    count(*) FILTER (list_contains(later_codes, from_code)) AS moves_back
FROM steps
WHERE from_code <> to_code
GROUP BY from_code, to_code

WITH RECURSIVE holdings AS (
    SELECT DISTINCT patient_guid,
        if(regexp_matches(art_number, '[1-9]'), art_number, NULL) AS number
    FROM ledger_entries
    WHERE patient_guid IS NOT NULL
), reachable AS (
    SELECT patient_guid, patient_guid AS other FROM holdings
    UNION
    SELECT r.patient_guid, b.patient_guid
    FROM reachable r JOIN holdings a ON a.patient_guid = r.other JOIN holdings b USING (number)
), members AS (
    SELECT patient_guid, min(other) AS person_id, count(*) AS guids FROM reachable GROUP BY ALL
)
SELECT DISTINCT members.*, count(DISTINCT number) OVER (PARTITION BY person_id) AS art_numbers
FROM members JOIN holdings USING (patient_guid)

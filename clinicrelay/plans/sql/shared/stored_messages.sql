-- Every row of the four feed tables, with the name of its table.
SELECT * RENAME (topic AS source_topic)
FROM (
    SELECT 'prescriptions' AS feed, * FROM prescriptions
    UNION ALL BY NAME SELECT 'profiles' AS feed, * FROM patient_profiles
    UNION ALL BY NAME SELECT 'acks' AS feed, * FROM dispensation_acks
    UNION ALL BY NAME SELECT 'dispensations' AS feed, * FROM dispensations
)

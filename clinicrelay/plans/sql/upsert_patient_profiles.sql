SELECT topic, texts['patientGuid'] AS patient_guid,
    coalesce(message_time, received_at) AS changed_at,
    texts['artNumber'] AS art_number, texts['sex'] AS sex, texts['dateOfBirth'] AS date_of_birth,
    texts['careStatus'] AS care_status
FROM routed_rows
WHERE feed = 'profiles' AND patient_guid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, patient_guid
    ORDER BY (changed_at, received_at, source_topic, msg_partition, msg_offset) DESC
) = 1

WITH changes AS (
    SELECT texts['patientGuid'] AS patient_guid, received_at,
        struct_pack(received_at, source_topic, msg_partition, msg_offset) AS arrival,
        [topic, texts['artNumber'], texts['careStatus']] AS state
    FROM routed_rows
    WHERE feed = 'profiles' AND patient_guid IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_guid ORDER BY arrival)
)
SELECT patient_guid, (row_number() OVER versions)::INT AS version_number, state[1] AS topic,
    state[2] AS art_number, state[3] AS care_status, received_at AS valid_from,
    lead(received_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY patient_guid ORDER BY arrival)

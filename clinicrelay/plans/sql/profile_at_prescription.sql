WITH records AS (
    SELECT DISTINCT feed, source_topic, msg_partition, msg_offset, received_at, topic,
        texts['patientGuid'] AS patient_guid, texts['careStatus'] AS care_status
    FROM routed_rows
    WHERE patient_guid IS NOT NULL
)
SELECT r.source_topic, r.msg_partition, r.msg_offset, r.topic, r.patient_guid,
    CASE
        WHEN p.received_at <= r.received_at THEN 'known'
        WHEN p.received_at > r.received_at THEN 'later'
        ELSE 'never'
    END AS profile_state,
    if(profile_state = 'known', p.received_at, NULL) AS profile_received_at,
    if(profile_state = 'known', p.care_status, NULL) AS care_status
FROM records r
LEFT JOIN records p ON p.feed = 'profiles' AND p.topic = r.topic AND p.patient_guid = r.patient_guid
WHERE r.feed = 'prescriptions'
QUALIFY row_number() OVER (
    PARTITION BY r.source_topic, r.msg_partition, r.msg_offset
    ORDER BY profile_state, (p.received_at, p.source_topic, p.msg_partition, p.msg_offset) DESC
) = 1

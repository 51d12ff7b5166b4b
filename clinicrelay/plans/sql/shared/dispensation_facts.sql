-- Readable dispensations with blank ids as null and with their dates parsed.
WITH fields AS (
    SELECT received_at, source_topic, msg_partition, msg_offset, code AS facility_code, drugs,
        [
            if(regexp_matches(id, '[^\x00-\x20]'), id, NULL)
            FOR id IN [message_id, body['patientGuid'] ->> '$', body['artNumber'] ->> '$',
                body['prescriptionUuid'] ->> '$']
        ] AS ids,
        [
            if(regexp_matches(day, '^(19|20)\d\d-\d\d-\d\d'), try_cast(day[:10] AS DATE), NULL)
            FOR day IN [body['dispensationDate'] ->> '$', body['nextVisitDate'] ->> '$']
        ] AS dates
    FROM typed_dispensations
    WHERE status = 'ok'
)
SELECT * EXCLUDE (ids, dates),
    ids[1] AS message_id, ids[2] AS patient_guid, ids[3] AS art_number, ids[4] AS prescription_uuid,
    dates[1] AS dispensed_on, dates[2] AS next_visit_on
FROM fields

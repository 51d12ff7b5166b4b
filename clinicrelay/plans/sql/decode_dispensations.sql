SELECT source_topic, msg_partition, msg_offset, status,
    unnest(CASE WHEN status = 'ok' THEN struct_pack(
        header_timestamp, sending_application, receiving_application, message_id, hmis_code,
        mfl_code, message_type,
        patient_guid := body['patientGuid'] ->> '$',
        art_number := body['artNumber'] ->> '$',
        body_hmis_code := body['hmisCode'] ->> '$',
        next_visit_date := body['nextVisitDate'] ->> '$',
        transaction_time := body['transactionTime'] ->> '$',
        dispensation_date := body['dispensationDate'] ->> '$',
        clinician := body['clinician'] ->> '$',
        clinician_id := body['clinicianId'] ->> '$',
        prescription_uuid := body['prescriptionUuid'] ->> '$',
        drug_count := len(drugs)::INT
    ) END)
FROM typed_dispensations

SELECT message_id, received_at, facility_code, patient_guid, art_number, prescription_uuid,
    dispensed_on, next_visit_on,
    coalesce(len(list_filter(drugs, lambda drug: NOT drug.is_null_line)), 0)::INT AS drug_count
FROM ledger_entries

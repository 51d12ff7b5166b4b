SELECT source_topic, msg_partition, msg_offset, drug_fault IS NULL AS has_medication_id,
    drug_fault AS reason
FROM typed_dispensations
WHERE status = 'ok' AND len(drugs) > 0

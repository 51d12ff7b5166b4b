SELECT source_topic, msg_partition, msg_offset, drug_fault IS DISTINCT FROM 'no_drugs' AS has_drugs
FROM typed_dispensations
WHERE status = 'ok'

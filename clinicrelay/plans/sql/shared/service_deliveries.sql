-- What the service writes for the topics it subscribes to.
SELECT source_topic, msg_partition, msg_offset, received_at, headers, topic,
    topic AS delivered_key, delivered_value
FROM routing_decisions
WHERE regexp_full_match(source_topic, '(dfz-)?(prescriptions|patient-profiles|dispensation-acks)')
UNION ALL
SELECT source_topic, msg_partition, msg_offset, received_at, headers, 'dispensations-prime',
    msg_key, msg_value
FROM typed_dispensations
WHERE source_topic = 'dispensations' AND reason IS NULL

WITH direct AS (
    SELECT source_topic, msg_partition, msg_offset, topic, delivered_key AS msg_key,
        delivered_value AS msg_value, 'service' AS delivered_by
    FROM service_deliveries
    UNION ALL
    SELECT source_topic, msg_partition, msg_offset, topic, topic, original, 'replay'
    FROM replayed_letters
    WHERE topic IS NOT NULL
), handled AS (
    SELECT * FROM typed_dispensations
    JOIN (VALUES (TIMESTAMP '2023-12-01'), (TIMESTAMP 'infinity')) stops(stop) ON received_at < stop
    WHERE source_topic = 'dispensations'
    QUALIFY NOT bool_or(reason IS NULL) OVER (PARTITION BY stop, message_id)
), backfilled AS (
    SELECT source_topic, msg_partition, msg_offset, 'dispensations-prime', msg_key, msg_value,
        'backfill'
    FROM handled
    WHERE reason = 'stale' AND drug_fault IS NULL AND regexp_matches(message_id, '[^\x00-\x20]')
    QUALIFY row_number() OVER (
        PARTITION BY message_id ORDER BY received_at, source_topic, msg_partition, msg_offset
    ) = 1
), moves AS (
    SELECT 'h-' || closed.code || '_m-PR' AS topic, 'h-' || heir.code || '_m-PR' AS final_topic
    FROM facility_successions
    JOIN listed_facilities closed USING (hmis_code)
    JOIN listed_facilities heir ON heir.hmis_code = final_code
    WHERE heir.code <> closed.code AND length(heir.code) <= 242
)
SELECT * FROM direct
UNION ALL
SELECT * FROM backfilled
UNION ALL
SELECT DISTINCT source_topic, msg_partition, msg_offset, final_topic, final_topic, msg_value,
    'redirect'
FROM direct JOIN moves USING (topic)

WITH written AS (
    SELECT texts['prescriptionUuid'] AS prescription_uuid, topic, received_at AS prescribed_at, [
        list_reverse(json_extract(drug, '$.*'))[
            list_position(list_reverse(json_keys(drug)), 'medicationId')
        ] FOR drug IN json_extract(coalesce(body['prescribedDrugs'], '[]'), '$[*]')
    ] AS ids
    FROM routed_rows
    WHERE feed = 'prescriptions' AND prescription_uuid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prescription_uuid ORDER BY received_at, source_topic, msg_partition, msg_offset
    ) = 1
), prescribed AS (
    SELECT *, list_distinct([
        id ->> '$' FOR id IN ids
        IF json_type(id) = 'VARCHAR' AND regexp_matches(id ->> '$', '[^\x00-\x20]')
    ]) AS wanted
    FROM written
), dispensed AS (
    SELECT prescription_uuid, count(*) AS entries, min(received_at) AS first_dispensed_at,
        flatten(list([drug.medication_id FOR drug IN drugs])) AS given
    FROM ledger_entries
    GROUP BY prescription_uuid
)
SELECT prescription_uuid, topic, prescribed_at, len(wanted) AS medications_prescribed,
    coalesce(entries, 0) AS dispensations, first_dispensed_at,
    len(list_filter(wanted, lambda id: list_contains(given, id))) AS medications_dispensed,
    CASE
        WHEN entries IS NULL THEN 'unfilled'
        WHEN medications_dispensed < medications_prescribed THEN 'partial'
        ELSE 'filled'
    END AS status
FROM prescribed LEFT JOIN dispensed USING (prescription_uuid)

-- Dispensations with their type faults, status, drugs, and the reason they were dropped on arrival.
WITH opened AS (
    SELECT * EXCLUDE (status), [
        {'kind': json_type(drug), 'fields': map_from_entries([
            (name, json_extract(drug, '$.*')[i]) FOR name, i IN json_keys(drug)
            IF name NOT IN json_keys(drug)[i + 1:]
        ])}
        FOR drug IN json_extract(body['dispensedDrugs'], '$[*]')
    ] AS elements
    FROM headed_messages
    WHERE feed = 'dispensations'
), drug_lists AS (
    SELECT *, [member.value FOR member IN occurrences IF member.name = 'dispensedDrugs'] AS lists
    FROM opened
), every_drug AS (
    SELECT *, flatten([json_extract(list, '$[*]') FOR list IN lists]) AS all_elements
    FROM drug_lists
), every_field AS (
    SELECT *, flatten([[
        {
            'name': field[1], 'kind': json_type(field[2]), 'text': field[2] ->> '$',
            'trimmed': regexp_replace(field[2] ->> '$', '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        } FOR field IN list_zip(json_keys(drug), json_extract(drug, '$.*'))
    ] FOR drug IN all_elements]) AS all_fields
    FROM every_drug
), typed AS (
    SELECT * EXCLUDE (elements, lists, all_elements, all_fields),
        CASE WHEN json_type(body['dispensedDrugs']) = 'ARRAY' THEN [
            {
                'line_number': i::INT,
                'is_null_line': e.kind = 'NULL',
                'msl_drug_id': e.fields['mslDrugId'] ->> '$',
                'quantity_dispensed': try_cast(trunc(try_cast(regexp_replace(
                    e.fields['quantityDispensed'] ->> '$', '[\x00-\x20]', '', 'g'
                ) AS DOUBLE)) AS INT),
                'dose_strength': e.fields['doseStrength'] ->> '$',
                'unit_quantity_per_dose': try_cast(regexp_replace(
                    e.fields['unitQuantityPerDose'] ->> '$', '[\x00-\x20]', '', 'g') AS DOUBLE),
                'frequency': e.fields['frequency'] ->> '$',
                'unit_of_measurement': e.fields['unitOfMeasurement'] ->> '$',
                'medication_id': e.fields['medicationId'] ->> '$',
                'is_named': regexp_matches(
                    coalesce(e.fields['medicationId'] ->> '$', ''), '[^\x00-\x20]')
            } FOR e, i IN elements
        ] END AS drugs,
        list_concat(
            header_faults,
            [
                {'path': member.name, 'found': json_type(member.value)} FOR member IN occurrences
                IF json_type(member.value) IN ('OBJECT', 'ARRAY') AND member.name IN ('patientGuid',
                    'artNumber', 'hmisCode', 'nextVisitDate', 'transactionTime', 'dispensationDate',
                    'clinician', 'clinicianId', 'prescriptionUuid')
            ],
            [
                {'path': 'dispensedDrugs', 'found': json_type(list)}
                FOR list IN lists IF json_type(list) NOT IN ('ARRAY', 'NULL')
            ],
            [
                {'path': 'dispensedDrugs[]', 'found': json_type(drug)}
                FOR drug IN all_elements IF json_type(drug) NOT IN ('OBJECT', 'NULL')
            ],
            [
                {'path': 'dispensedDrugs[].' || f.name, 'found': f.kind} FOR f IN all_fields
                IF CASE
                    WHEN f.name IN ('mslDrugId', 'doseStrength', 'frequency', 'unitOfMeasurement',
                        'medicationId') THEN f.kind IN ('OBJECT', 'ARRAY')
                    WHEN f.kind = 'NULL' OR f.trimmed IN ('', 'null') THEN false
                    WHEN f.name = 'quantityDispensed'
                        THEN NOT (f.kind = 'DOUBLE' OR regexp_full_match(f.trimmed, '[+-]?\d+'))
                            OR try_cast(trunc(try_cast(f.trimmed AS DOUBLE)) AS INT) IS NULL
                    WHEN f.name = 'unitQuantityPerDose'
                        THEN NOT regexp_full_match(f.text, 'NaN|-?Infinity|-?INF') AND NOT
                            regexp_full_match(f.trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                END
            ]
        ) AS faults
    FROM every_field
), inspected AS (
    SELECT *,
        CASE
            WHEN routing_reason IN ('empty_message', 'parse_error') OR len(faults) > 0
                THEN 'parse_error'
            WHEN routing_reason = 'missing_header' THEN 'missing_header'
            ELSE 'ok'
        END AS status,
        CASE
            WHEN status <> 'ok' THEN status
            WHEN NOT regexp_matches(coalesce(header_timestamp, ''), '[^\x00-\x20]')
                THEN 'missing_timestamp'
            WHEN message_time IS NULL THEN 'bad_timestamp'
        END AS header_fault,
        CASE
            WHEN coalesce(len(drugs), 0) = 0 THEN 'no_drugs'
            WHEN list_filter(drugs, lambda d: d.is_null_line OR d.is_named)[1].is_null_line
                THEN 'null_drug'
            WHEN len(list_filter(drugs, lambda d: d.is_named)) = 0 THEN 'no_medication_id'
        END AS drug_fault
    FROM typed
)
SELECT *, coalesce(
    header_fault, if(message_time < received_at - INTERVAL 24 HOURS, 'stale', NULL), drug_fault
) AS reason
FROM inspected

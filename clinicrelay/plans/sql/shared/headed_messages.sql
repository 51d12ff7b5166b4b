-- Messages with their header fields, cleaned code, routing reason and parsed time.
WITH listed AS (
    SELECT *, json_keys(body['msh']) AS names, json_extract(body['msh'], '$.*') AS members
    FROM parsed_messages
), opened AS (
    SELECT * EXCLUDE (names, members), map_from_entries(
        [(name, members[i]) FOR name, i IN names IF name NOT IN names[i + 1:]]
    ) AS msh
    FROM listed
), typed AS (
    SELECT *, flatten([
        CASE
            WHEN json_type(member.value) NOT IN ('OBJECT', 'NULL')
                THEN [{'path': 'msh', 'found': json_type(member.value)}]
            ELSE [
                {'path': 'msh.' || field[1], 'found': field[2]}
                FOR field IN list_zip(json_keys(member.value), json_type(member.value, '$.*'))
                IF field[2] IN ('OBJECT', 'ARRAY') AND field[1] IN ('timestamp',
                    'sendingApplication', 'receivingApplication', 'messageId', 'hmisCode',
                    'mflCode', 'messageType')
            ]
        END FOR member IN occurrences IF member.name = 'msh'
    ]) AS header_faults
    FROM opened
), judged AS (
    SELECT *, CASE
        WHEN NOT regexp_matches(coalesce(msg_value, ''), '[^\x00-\x20]') THEN 'empty_message'
        WHEN root_type IS NULL OR root_type NOT IN ('OBJECT', 'NULL') OR len(header_faults) > 0
            THEN 'parse_error'
        WHEN json_type(body['msh']) = 'OBJECT' THEN 'ok'
        ELSE 'missing_header'
    END AS status
    FROM typed
), decoded AS (
    SELECT * EXCLUDE (msh),
        if(status = 'ok', msh['timestamp'] ->> '$', NULL) AS header_timestamp,
        if(status = 'ok', msh['sendingApplication'] ->> '$', NULL) AS sending_application,
        if(status = 'ok', msh['receivingApplication'] ->> '$', NULL) AS receiving_application,
        if(status = 'ok', msh['messageId'] ->> '$', NULL) AS message_id,
        if(status = 'ok', msh['hmisCode'] ->> '$', NULL) AS hmis_code,
        if(status = 'ok', msh['mflCode'] ->> '$', NULL) AS mfl_code,
        if(status = 'ok', msh['messageType'] ->> '$', NULL) AS message_type
    FROM judged
), cleaned AS (
    SELECT *,
        nullif(trim(regexp_replace(hmis_code, '[^a-zA-Z0-9.-]+', '_', 'g'), '._'), '') AS code,
        regexp_replace(header_timestamp, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stamp,
        try_cast(stamp[1:7] || '-01' AS DATE) AS stamp_month
    FROM decoded
)
SELECT * EXCLUDE (stamp, stamp_month),
    'h-' || code || '_m-PR' AS destination,
    CASE
        WHEN status <> 'ok' THEN status
        WHEN NOT regexp_matches(coalesce(hmis_code, ''), '[^\x00-\x20]') THEN 'missing_code'
        WHEN code IS NULL THEN 'invalid_code'
        WHEN length(code) > 242 THEN 'invalid_destination'
    END AS routing_reason,
    CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d')
        AND stamp[1:4] > '0000' AND stamp[9:10] BETWEEN '01' AND '31' AND stamp[12:] <= '24:00:00'
    THEN least(stamp_month + (stamp[9:10]::INT - 1), last_day(stamp_month))
        + to_seconds(stamp[12:13]::INT * 3600 + stamp[15:16]::INT * 60 + stamp[18:19]::INT)
    END AS message_time
FROM cleaned

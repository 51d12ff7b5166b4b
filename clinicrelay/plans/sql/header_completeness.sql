WITH fields AS (
    SELECT
        if(regexp_matches(sending_application, '[^\x00-\x20]'), sending_application, '(none)')
            AS sender,
        unnest(['timestamp', 'sendingApplication', 'receivingApplication', 'messageId', 'hmisCode',
            'mflCode', 'messageType']) AS field_name,
        unnest([header_timestamp, sending_application, receiving_application, message_id, hmis_code,
            mfl_code, message_type]) AS text
    FROM headed_messages
    WHERE feed <> 'letters' AND status = 'ok'
)
SELECT sender, field_name, count(*) FILTER (text IS NULL) AS null_values,
    count(*) FILTER (NOT is_filled) AS blank_values, count(*) FILTER (is_filled) AS filled_values,
    count(DISTINCT text) FILTER (is_filled) AS distinct_values
FROM (SELECT *, regexp_matches(text, '[^\x00-\x20]') AS is_filled FROM fields)
GROUP BY ALL

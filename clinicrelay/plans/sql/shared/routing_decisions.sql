-- The routed feeds, each row with what is delivered for it.
SELECT * RENAME (routing_reason AS reason),
    if(routing_reason IS NULL, destination, 'dead-letter') AS topic,
    CASE routing_reason
        WHEN 'empty_message' THEN 'Empty message'
        WHEN 'parse_error' THEN 'JSON parse error: malformed or mistyped JSON'
        WHEN 'missing_header' THEN 'Missing msh header'
        WHEN 'missing_code' THEN 'Missing hmisCode'
        WHEN 'invalid_code' THEN 'Invalid hmisCode: ' || hmis_code
        WHEN 'invalid_destination' THEN 'Invalid topic name: ' || destination
    END AS error_text,
    coalesce(
        '{"error":"' || replace(error_text, '"', '''') || '","originalMessage":'
            || coalesce(msg_value, 'null') || '}',
        msg_value
    ) AS delivered_value
FROM headed_messages
WHERE feed IN ('prescriptions', 'profiles', 'acks')

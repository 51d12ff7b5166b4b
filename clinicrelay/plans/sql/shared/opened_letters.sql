-- The stored dead letters, taken apart.
SELECT topic AS source_topic, msg_partition, msg_offset, received_at,
    coalesce(
        regexp_full_match(msg_value, '(?s)\{"error":"[^"]*","originalMessage":.*\}'), false
    ) AS is_letter,
    CASE WHEN is_letter THEN split_part(msg_value, '"', 4) END AS error_text,
    CASE WHEN is_letter AND msg_value <> '{"error":"Empty message","originalMessage":null}'
        THEN msg_value[length('{"error":"' || error_text || '","originalMessage":') + 1:-2]
    END AS original
FROM dead_letter_backlog

SELECT source_topic, field_name, json_type, count(*) AS messages,
    min(received_at) AS first_received, max(received_at) AS last_received,
    count(nullif(json_type, 'null')) OVER (PARTITION BY source_topic, field_name) > 1 AS is_mixed
FROM body_fields
GROUP BY source_topic, field_name, json_type

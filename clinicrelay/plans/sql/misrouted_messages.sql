WITH holders AS (
    SELECT mfl_code, count(*) AS candidates, list(code) AS codes, min(hmis_code) AS first_code
    FROM listed_facilities
    GROUP BY ALL
)
SELECT source_topic, msg_partition, msg_offset, message_id, topic, mfl_code, candidates,
    if(candidates = 1, first_code, NULL) AS expected_code
FROM routed_rows JOIN holders USING (mfl_code)
WHERE regexp_matches(mfl_code, '[^\x00-\x20]') AND NOT list_contains(codes, code)

-- Each stored letter once, with what routing its original again leads to.
WITH repairs AS (
    SELECT mfl_code, 'h-' || min(code) || '_m-PR' AS repaired_topic
    FROM listed_facilities
    WHERE regexp_matches(mfl_code, '[^\x00-\x20]')
    GROUP BY mfl_code
    HAVING count(*) = 1 AND length(min(code)) <= 242
)
SELECT DISTINCT source_topic, msg_partition, msg_offset,
    CASE
        WHEN NOT is_letter THEN 'unreadable'
        WHEN routing_reason IS NULL THEN 'routed'
        WHEN repaired_topic IS NOT NULL THEN 'repaired'
        ELSE 'rejected'
    END AS outcome,
    CASE outcome WHEN 'routed' THEN destination WHEN 'repaired' THEN repaired_topic END AS topic,
    msg_value AS original
FROM headed_messages LEFT JOIN repairs USING (mfl_code)
WHERE feed = 'letters'

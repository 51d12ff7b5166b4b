WITH lines AS (
    SELECT DISTINCT source_topic, msg_partition, msg_offset, line_number, msl_drug_id
    FROM dispensed_lines
    WHERE reason = 'no_medication_id'
), matched AS (
    SELECT l.*, count(m.medication_id) AS candidates,
        if(count(m.medication_id) = 1, min(m.medication_id), NULL) AS medication_id
    FROM lines l
    LEFT JOIN medications m
        ON m.msl_drug_id = l.msl_drug_id AND regexp_matches(m.msl_drug_id, '[^\x00-\x20]')
    GROUP BY ALL
)
SELECT *,
    bool_or(candidates = 1) OVER (PARTITION BY source_topic, msg_partition, msg_offset)
        AS is_recovered
FROM matched

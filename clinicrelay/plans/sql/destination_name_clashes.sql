SELECT topic, folded_name, count(*) OVER (PARTITION BY folded_name) AS clashing_topics, messages
FROM (
    SELECT topic, replace(lower(topic), '.', '_') AS folded_name, count(*) AS messages
    FROM routed_rows
    GROUP BY ALL
)
QUALIFY clashing_topics > 1

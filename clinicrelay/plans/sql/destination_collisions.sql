SELECT *, count(*) OVER (PARTITION BY topic) AS spellings,
    row_number() OVER (PARTITION BY topic ORDER BY messages DESC, raw_code) = 1 AS is_main
FROM (SELECT topic, hmis_code AS raw_code, count(*) AS messages FROM routed_rows GROUP BY ALL)
QUALIFY spellings > 1

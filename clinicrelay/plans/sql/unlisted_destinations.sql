WITH strays AS (
    SELECT topic, code, count(*) AS messages
    FROM routed_rows ANTI JOIN listed_facilities USING (code)
    GROUP BY ALL
)
SELECT topic, messages, f.hmis_code AS nearest_code, levenshtein(s.code, f.code)::INT AS edits
FROM strays s
LEFT JOIN listed_facilities f ON levenshtein(s.code, f.code) <= 2
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY edits, nearest_code) = 1

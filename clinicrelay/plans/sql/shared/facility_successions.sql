-- Where the successors of each closed facility lead.
WITH RECURSIVE walks AS (
    SELECT hmis_code, successor_code AS reached, [hmis_code] AS passed
    FROM facilities
    WHERE successor_code IS NOT NULL
    UNION ALL
    SELECT w.hmis_code, f.successor_code, list_append(w.passed, w.reached)
    FROM walks w JOIN facilities f ON f.hmis_code = w.reached
    WHERE f.successor_code IS NOT NULL AND NOT list_contains(w.passed, w.reached)
), ends AS (
    SELECT *, CASE
        WHEN list_contains(passed, reached) THEN 'loop'
        WHEN reached IN (SELECT hmis_code FROM facilities) THEN 'resolved'
        ELSE 'dangling'
    END AS status
    FROM walks
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY hmis_code)
)
SELECT hmis_code, status, if(status = 'resolved', reached, NULL) AS final_code,
    if(status = 'resolved', len(passed), NULL)::INT AS hops
FROM ends

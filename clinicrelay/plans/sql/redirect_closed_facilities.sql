SELECT hmis_code, status, final_code, hops, coalesce(n, 0) AS messages
FROM facility_successions
JOIN listed_facilities USING (hmis_code)
LEFT JOIN (SELECT code, count(*) AS n FROM routed_rows GROUP BY code) USING (code)

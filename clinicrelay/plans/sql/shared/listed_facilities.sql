-- The facilities with their cleaned codes.
SELECT *, nullif(trim(regexp_replace(hmis_code, '[^a-zA-Z0-9.-]+', '_', 'g'), '._'), '') AS code
FROM facilities

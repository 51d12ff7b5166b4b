-- The drug lines of readable dispensations.
SELECT * EXCLUDE (drugs), unnest(drugs, recursive := true)
FROM typed_dispensations
WHERE status = 'ok'

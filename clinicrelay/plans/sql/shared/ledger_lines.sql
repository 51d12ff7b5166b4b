-- The drug lines of the ledger entries.
SELECT * EXCLUDE (drugs), unnest(drugs, recursive := true) FROM ledger_entries

"""Column expressions for strings, JSON, facility codes, timestamps and dead letters."""

"""Column expressions for timestamps, numbers, CSV and JSON parsing, and ledger addresses."""

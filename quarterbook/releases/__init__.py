"""Parse human-readable release sheets into validated ledger rows, without writing any tables."""

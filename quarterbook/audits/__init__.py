"""Data quality checks for constraints that the ledger and the register do not enforce."""

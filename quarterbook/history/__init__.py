"""Profiling, ledger backfill and reconciliation for the legacy, manually maintained history."""

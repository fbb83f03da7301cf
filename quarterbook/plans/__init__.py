"""End-to-end jobs. Each is idempotent and writes to a store within a transaction."""

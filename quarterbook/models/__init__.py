"""Models trained on the ledger, the register and manual review decisions.

Each model is evaluated on held-out rows and is deterministic across runs.
"""

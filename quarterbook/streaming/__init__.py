"""Streaming jobs that update a store as manifest entries, workbooks and ledger rows arrive.

Restatements can arrive years late, so no watermark could safely evict state. These jobs therefore
keep their state in store tables partitioned by quarter, and each micro-batch reads only the
partitions it affects.
"""

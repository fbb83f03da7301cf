"""Readers and writers for input tables, workbooks, the committed table store and SQL databases."""

"""Fuzzy matching for names that have no exact match."""

"""Organisation lineage across renames, mergers and splits."""

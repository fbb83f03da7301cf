"""The published report, its legacy-format variant, and their pivot tables."""

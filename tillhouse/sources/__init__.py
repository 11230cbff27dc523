"""Readers for tables, landed files, archives, snapshots, paginated APIs and databases."""

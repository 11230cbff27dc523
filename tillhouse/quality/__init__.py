"""Validation of tables, snapshot files and documents against their declared schemas."""

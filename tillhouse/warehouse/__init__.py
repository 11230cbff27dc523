"""Warehouse loaders for staging tables, dimensions, facts and document collections."""

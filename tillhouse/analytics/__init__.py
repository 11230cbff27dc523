"""Reports and feature tables, implemented as DataFrame transformations.

Descriptive reports count every row, including duplicates, to reflect the extract as delivered.
Feature tables and reconciliations deduplicate redelivered rows. Returns count as sales throughout.
"""

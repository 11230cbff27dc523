"""Ingest, validate, warehouse and analyse in-store and online sales on Apache Spark."""

__version__ = "0.1.0"

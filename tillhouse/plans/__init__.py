"""Runnable jobs, each applying library functions to a directory of source tables.

A job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write output or are
configurable also take ``settings``. All jobs are registered by name in ``JOBS``.
"""

from tillhouse.plans import (
    customers,
    documents,
    models,
    products,
    profiling,
    quality,
    sales,
    streams,
    warehouse,
)
from tillhouse.plans.registry import JOBS, equivalent_sql

__all__ = [
    "JOBS",
    "customers",
    "documents",
    "equivalent_sql",
    "models",
    "products",
    "profiling",
    "quality",
    "sales",
    "streams",
    "warehouse",
]

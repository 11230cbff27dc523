"""Atomic, idempotent writers that never expose partial output or duplicate data on retry."""

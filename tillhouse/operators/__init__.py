"""Generic, skew-tolerant DataFrame operators with no sales-specific logic."""

"""Schema definitions for the source extracts, warehouse tables and document collections."""

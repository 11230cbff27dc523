"""Jobs that ingest files, archives and API feeds, and record extraction metadata per source."""

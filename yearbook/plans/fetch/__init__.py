"""Jobs that decode and ingest provider responses and monitor downloads."""

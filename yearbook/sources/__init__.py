"""Readers for stored tables, provider responses, raw CSV files and the catalog."""

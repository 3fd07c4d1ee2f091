"""Sinks for publishing a panel: CSV, documentation tables, SQL scripts and named tables."""

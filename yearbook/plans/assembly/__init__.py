"""Jobs that inspect raw sources and merge them into a panel."""

"""Jobs that query, profile, validate and export a stored panel."""

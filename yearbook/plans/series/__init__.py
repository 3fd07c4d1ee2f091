"""Jobs that process the observation log."""

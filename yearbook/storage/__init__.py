"""Storage layer for job output. Output files are never deleted or overwritten."""

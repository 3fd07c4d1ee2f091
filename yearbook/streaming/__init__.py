"""Structured Streaming jobs over append-only file sources.

Each call processes the files added since the last call with the same `output_dir` and returns the
current state of the output table. Rows arriving weeks late must still be included, so no job uses a
watermark. All writes are idempotent, so replaying a batch after a restart causes neither data loss
nor duplicates.
"""

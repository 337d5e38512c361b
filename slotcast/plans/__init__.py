"""File-based batch jobs: the four pipeline stages and incremental updates to their tables."""

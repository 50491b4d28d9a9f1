"""Structured Streaming jobs: live snapshots to deduplicated, scored shots and running team totals."""

"""Data sources for corpus files, chunk snapshots and the persisted index."""

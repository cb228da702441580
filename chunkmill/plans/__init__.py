"""End-to-end pipelines that load files, tables or snapshots into an index."""

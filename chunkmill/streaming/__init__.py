"""Structured Streaming jobs that incrementally update the index and its related tables.

Each job processes all available input and then stops. Rerunning it with the same ``output_dir``
resumes from its checkpoint. File stream sources require a directory or a glob, so table names are
wrapped in braces: the resulting glob matches the table whether it is a single file or a directory.
"""

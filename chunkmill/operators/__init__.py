"""Pipeline stages from source rows to search results, and the jobs for each stage."""

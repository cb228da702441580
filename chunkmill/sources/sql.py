"""DuckDB reference queries used in tests to cross-check this package's jobs, where expressible in SQL."""

from chunkmill.operators.sql import index_summary

FILE_ROUTES = r"""
SELECT path, regexp_extract(path, '[^/]*$') AS filename,
       lower(regexp_extract(path, '[^/](\.[^./]+)$', 1)) AS extension,
       CASE WHEN extension = '.csv' AND contains(lower(path), 'data/actionnaires.csv') THEN 'lookup'
            WHEN extension IN ('.csv', '.txt') THEN extension[2:]
            ELSE 'ignored' END AS route,
       octet_length(body) AS n_bytes
FROM corpus_files
"""

SAVED_CHUNKS = index_summary("index_chunks")

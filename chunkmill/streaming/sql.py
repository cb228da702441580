"""DuckDB reference queries used in tests to cross-check the streams' final results, where expressible in SQL."""

from chunkmill.operators.sql import (
    FILTERED_KEYWORD_HITS,
    VALIDATED_UPLOADS,
    MERGED_INDEX,
    index_summary,
    build_postings_sql,
)

STREAMED_INDEX = index_summary(MERGED_INDEX)

REFRESHED_POSTINGS = build_postings_sql(MERGED_INDEX)

ANSWERED_REQUESTS = f"SELECT query_id, rank, id, score FROM ({FILTERED_KEYWORD_HITS})"

UPLOAD_PROGRESS = f"""
SELECT coalesce(strftime(make_timestamp(epoch_us(saved_at)), '%Y-%m-%d'), 'unknown') AS saved_day,
       count(*) AS n_uploads,
       count(*) FILTER (verdict <> 'ok') AS n_refused,
       count(embedding) FILTER (verdict = 'ok') AS n_embedded,
       coalesce(sum(strlen(content)) FILTER (verdict = 'ok'), 0)::BIGINT AS content_bytes
FROM {VALIDATED_UPLOADS}
GROUP BY ALL
"""

"""Compare each job's output with its reference SQL query on the sample tables."""

import duckdb
import pytest

from chunkmill.operators import (
    chunking,
    delivery,
    documents,
    embedding,
    enrichment,
    indexing,
    ranking,
    sql,
)
from chunkmill.operators import keyword_search as keywords
from chunkmill.operators import vector_search as vectors
from chunkmill.plans import many_indexes
from chunkmill.plans import sql as plan_sql
from chunkmill.sources import corpus, snapshots
from chunkmill.sources import sql as source_sql
from chunkmill.streaming import search, uploads
from chunkmill.streaming import sql as streaming_sql
from tests.tables import SCHEMAS, assert_rows_equal

STATEMENTS = {
    corpus.scan_corpus: source_sql.FILE_ROUTES,
    snapshots.write_chunks_json: source_sql.SAVED_CHUNKS,
    snapshots.write_chunks_jsonl: source_sql.SAVED_CHUNKS,
    documents.valid_values: sql.CELL_VALIDITY,
    documents.normalize_whitespace: sql.COLLAPSED_REPORTS,
    documents.project_metadata: sql.VALID_METADATA,
    enrichment.normalize_key: sql.NAME_KEYS,
    chunking.chunk_by_words: sql.WORD_CHUNKS,
    chunking.split_oversize_chunks: sql.SPLIT_WINDOWS,
    embedding.reuse_embeddings: sql.REUSED_EMBEDDINGS,
    delivery.assign_batches: sql.UPLOAD_BATCHES,
    delivery.resume_delivery: sql.RESUMED_DELIVERY,
    indexing.validate_uploads: sql.UPLOAD_VALIDATION_RESULTS,
    indexing.upsert_index: sql.UPSERTED_INDEX,
    indexing.preview_upsert: sql.UPSERT_EFFECTS,
    indexing.rebuild_index_with_backup: sql.BACKUP_AND_LIVE_INDEX,
    indexing.index_completeness: sql.INDEX_COMPLETENESS,
    keywords.fetch_by_key: sql.FETCHED_CHUNKS,
    keywords.filter_index: sql.FILTERED_CHUNKS,
    keywords.build_postings: sql.POSTINGS,
    keywords.fulltext_search: sql.KEYWORD_HITS,
    keywords.filtered_fulltext_search: sql.FILTERED_KEYWORD_HITS,
    keywords.search_with_context: sql.PASSAGES,
    vectors.vector_search: sql.NEAREST_CHUNKS,
    vectors.filtered_vector_search: sql.FILTERED_NEAREST_CHUNKS,
    ranking.hybrid_search: sql.HYBRID_HITS,
    many_indexes.merge_runs_into_index: plan_sql.MERGED_RUNS,
    uploads.stream_upsert_index: streaming_sql.STREAMED_INDEX,
    uploads.stream_upload_progress: streaming_sql.UPLOAD_PROGRESS,
    search.stream_postings_refresh: streaming_sql.REFRESHED_POSTINGS,
    search.stream_fulltext_search: streaming_sql.ANSWERED_REQUESTS,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(STATEMENTS[job]).to_arrow_table().to_pylist()
    assert expected
    assert_rows_equal(job(spark, sample_dir), expected)

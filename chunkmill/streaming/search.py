"""Streaming jobs that sync the search tables with uploads and process incoming search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chunkmill.cluster import new_folder
from chunkmill.operators.keyword_search import PostingsTable, find_filtered_keyword_hits
from chunkmill.operators.vector_search import IvfTable
from chunkmill.schema import SEARCH_QUERIES_SCHEMA
from chunkmill.sources.paths import glob_paths
from chunkmill.sources.search_table import open_index
from chunkmill.streaming.uploads import stream_uploads

HITS_SCHEMA = "query_id long, rank int, id string, score double"


def stream_postings_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Refresh postings for only the chunks changed by each micro-batch of the upload queue.

    The resulting table, including its totals, matches a full rebuild from the upserted index.
    """
    output_dir = output_dir or new_folder(spark, "stream-postings")
    postings = PostingsTable(spark, output_dir)
    stream_uploads(spark, data_dir, output_dir, files_per_trigger, [postings])
    return postings.read()


def stream_vector_search_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
    k: int = 10,
) -> DataFrame:
    """Update the IVF table as uploads arrive, then run the approximate vector search queries against it.

    Each micro-batch inserts, updates and deletes only the vectors of changed ids. The centroids are retrained
    only after the table has ingested three times as many vectors as they were trained on.
    """
    output_dir = output_dir or new_folder(spark, "stream-vectors")
    ivf_table = IvfTable(spark, output_dir)
    stream_uploads(spark, data_dir, output_dir, files_per_trigger, [ivf_table])
    return ivf_table.search(
        spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
            f"{data_dir}/search_queries.parquet"
        ),
        k,
    )


def stream_fulltext_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_trigger: int = 1_000,
    k: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """Run filtered keyword queries against search tables synced with the index, and write the hits.

    Writes are idempotent: each micro-batch has its own hits directory, which is overwritten on replay.
    """
    output_dir = output_dir or new_folder(spark, "stream-search")
    # Fail fast on an invalid index location instead of waiting for the first query.
    open_index(spark, data_dir, index_dir)

    def search_batch(queries: DataFrame, batch_id: int) -> None:
        hits = find_filtered_keyword_hits(
            open_index(spark, data_dir, index_dir), queries, k, postings_dir=output_dir
        )
        hits.write.parquet(f"{output_dir}/hits/batch={batch_id}", mode="overwrite")

    (
        spark.readStream.schema(SEARCH_QUERIES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{data_dir}/{{search_queries.parquet}}")
        .drop("embedding")
        .writeStream.foreachBatch(search_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(HITS_SCHEMA).parquet(
        *glob_paths(spark, f"{output_dir}/hits", "batch=*")
    )

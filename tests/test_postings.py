"""Tests for how term counting and scoring are partitioned across tasks."""

from collections import Counter

from pyspark.sql import functions as F

from chunkmill.operators import keyword_search


def test_term_counting_parallelism_scales_with_text_size(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(keyword_search, "_COUNTED_BYTES_PER_TASK", 1_000, raising=False)
    chunks = spark.range(0, 2_000, 1, 1).select(
        F.col("id").cast("string"), F.lit("to be to x").alias("content")
    )
    postings, get_totals = keyword_search.PostingsTable(spark, output_dir)._derive(
        chunks
    )
    rows = postings.withColumn("task", F.spark_partition_id()).collect()
    expected = dict.fromkeys([("to", 2, 4), ("be", 1, 4), ("x", 1, 4)], 2_000)
    assert Counter((row.term, row.tf, row.doc_len) for row in rows) == expected
    assert get_totals() == {"n_chunks": 2_000, "total_length": 8_000}
    assert max(Counter(row.task for row in rows).values()) < 450


def test_term_counting_limits_text_size_per_task(spark, output_dir):
    content = F.rpad(F.lit("word"), 10_000, " ").alias("content")
    chunks = spark.range(0, 2_400, 1, 1).select(F.col("id").cast("string"), content)
    postings, _ = keyword_search.PostingsTable(spark, output_dir)._derive(chunks)
    chunks_per_task = Counter(postings.select(F.spark_partition_id()).collect())
    assert (
        chunks_per_task.total() == 2_400
        and max(chunks_per_task.values()) * 10_000 < 5 << 20
    )


def test_scoring_parallelism_scales_with_chunk_count(spark, monkeypatch):
    original_score = keyword_search.TermCounts.score
    partition_counts = []

    def record_partitions_and_score(term_counts, pairs, *args):
        partition_counts.append(pairs.rdd.getNumPartitions())
        return original_score(term_counts, pairs, *args)

    monkeypatch.setattr(keyword_search, "_SCORED_CHUNKS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(keyword_search.TermCounts, "score", record_partitions_and_score)
    index = spark.range(0, 120, 1, 1).select(
        F.col("id").cast("string"), F.lit("word").alias("content")
    )
    queries = spark.range(1).select(
        F.col("id").alias("query_id"), F.lit("word").alias("query_text")
    )
    hits = keyword_search.find_keyword_hits(
        keyword_search.scan_term_counts(index, queries), queries, 3
    )
    assert sorted(hits.select("rank", "id").collect()) == [
        (1, "0"),
        (2, "1"),
        (3, "10"),
    ]
    assert partition_counts == [12]

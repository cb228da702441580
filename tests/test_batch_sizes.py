"""Tests that Arrow batches passed to Python stay bounded regardless of partition size."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from chunkmill.functions.vectors import pack_vectors, to_matrix
from chunkmill.operators import vector_search
from chunkmill.operators.chunking import ChunkRule, WordTokenizer
from chunkmill.operators.embedding import EmbeddingConfig
from chunkmill.schema import INDEX
from chunkmill.sources import snapshots
from chunkmill.sources.keyed_table import KeyedTable
from chunkmill.streaming.ingest import stream_enriched_chunks
from tests.tables import add_rows

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def assert_small_batch(batch):
    assert batch.nbytes < 5 << 20, f"a batch of {batch.nbytes} bytes"
    return batch


@F.arrow_udf(BinaryType())
def packed_if_small(vectors: pa.Array) -> pa.Array:
    return pack_vectors(to_matrix(assert_small_batch(vectors)))


@F.arrow_udf(StringType())
def text_if_small(texts: pa.Array) -> pa.Array:
    return assert_small_batch(texts)


def make_size_checked_chunks(spark):
    """Build a single 9 MB partition of synthetic chunks, passed through a UDF that checks batch size."""
    text = F.rpad(F.col("id").cast("string"), 30_000, ".")
    return spark.range(0, 300, 1, 1).select(
        F.col("id").cast("string"), text_if_small(text).alias("content")
    )


def make_embedded_chunks(spark, start, stop):
    """Build a single partition of synthetic 6 kB chunks whose embeddings alternate between two basis vectors."""
    ids = np.arange(start, stop)
    vectors = np.eye(2, 1_536, dtype=np.float32)[ids % 2]
    return spark.createDataFrame(
        pa.table({"id": ids.astype(str), "embedding": list(vectors)})
    ).repartition(1)


def test_ivf_build_uses_small_batches(spark, output_dir, monkeypatch):
    monkeypatch.setattr(vector_search, "packed", packed_if_small)
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    ivf_table = vector_search.IvfTable(spark, output_dir)
    index.replace(make_embedded_chunks(spark, 0, 3_600))
    original_limit = spark.conf.get(BATCH_SETTING)
    ivf_table.follow(index)
    hits = ivf_table.search(
        make_embedded_chunks(spark, 0, 1).withColumnRenamed("id", "query_id"), k=2
    )
    assert sorted(hits.select("rank", "id", "score").collect()) == [
        (1, "0", 1.0),
        (2, "10", 1.0),
    ]
    assert spark.conf.get(BATCH_SETTING) == original_limit


def test_embedding_and_snapshot_write_use_small_batches(spark, output_dir):
    for _ in range(2):
        assert (
            snapshots.write_snapshot(
                EmbeddingConfig().add_to(make_size_checked_chunks(spark)),
                output_dir,
                snapshots.JSONL,
            )
            == 300
        )


def test_streaming_ingest_uses_small_batches(spark, tmp_path):
    class SizeCheckedTokenizer(WordTokenizer):
        def split(self, text):
            return super().split(text_if_small(text))

    rows = [
        {"row_id": n, "source_file": "a.csv", "page_content": "x" * 30_000}
        for n in range(700)
    ]
    data_dir = add_rows(tmp_path, search_results=rows, shareholder_results=[])
    saved_df = stream_enriched_chunks(
        spark, data_dir, rule=ChunkRule(min_tokens=1), tokenizer=SizeCheckedTokenizer()
    )
    assert saved_df.select("embedding_l1").collect() == [(1.0,)] * 700


def test_exact_search_uses_small_batches(spark):
    @F.arrow_udf("array<float>")
    def check_batch_size(vectors: pa.Array) -> pa.Array:
        return assert_small_batch(vectors)

    index = (
        make_embedded_chunks(spark, 0, 1_500)
        .checkpoint()
        .withColumn("embedding", check_batch_size("embedding"))
    )
    queries = make_embedded_chunks(spark, 1, 2).withColumnRenamed("id", "query_id")
    hits = vector_search.find_nearest_chunks(index, queries, 2, dimensions=1_536)
    assert sorted(hits.select("rank", "id", "score").collect()) == [
        (1, "1", 1.0),
        (2, "1001", 1.0),
    ]


def test_json_arrays_are_written_incrementally_as_valid_files(spark, tmp_path):
    records = pa.record_batch({"text": [json.dumps({"content": "x" * 30_000})] * 100})
    assert (
        max(line.nbytes for line in snapshots._join_into_arrays([records] * 10))
        < 2 << 20
    )

    chunks = spark.range(0, 1_000, 1, 1).select(
        F.col("id").cast("string"), F.lit("x" * 30_000).alias("content")
    )
    snapshots.write_snapshot(chunks, str(tmp_path), snapshots.JSON)
    arrays = [json.loads(path.read_text()) for path in tmp_path.glob("*.json")]
    assert len(arrays) == 2 and sorted(
        int(row["id"]) for array in arrays for row in array
    ) == list(range(1_000))
    assert (
        snapshots.read_snapshot(spark, str(tmp_path), snapshots.JSON)
        .select("id")
        .distinct()
        .count()
        == 1_000
    )


def test_incremental_ivf_update_uses_small_batches(spark, output_dir, monkeypatch):
    monkeypatch.setattr(vector_search, "packed", packed_if_small)
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    ivf_table = vector_search.IvfTable(spark, output_dir, recall=1)
    for start, stop in ((0, 1_200), (1_200, 4_500)):
        index.upsert(make_embedded_chunks(spark, start, stop))
        ivf_table.follow(index)
    assert (ivf_table.notes()["generation"], ivf_table.read().count()) == (1, 4_500)


def test_upsert_uses_small_batches(spark, output_dir):
    assert (
        KeyedTable(spark, output_dir, INDEX).upsert(make_size_checked_chunks(spark))
        == 300
    )


def test_vector_serialization_uses_small_batches(spark, tmp_path, monkeypatch):
    json_numbers = snapshots._json_numbers.func

    @F.arrow_udf("string")
    def serialize_with_size_check(vectors: pa.Array) -> pa.Array:
        return json_numbers(assert_small_batch(vectors))

    monkeypatch.setattr(snapshots, "_json_numbers", serialize_with_size_check)
    make_embedded_chunks(spark, 0, 3_600).write.parquet(
        f"{tmp_path}/index_chunks.parquet"
    )
    assert (
        snapshots.write_chunks_jsonl(spark, str(tmp_path))
        .select("embedding_l1")
        .collect()
        == [(1.0,)] * 3_600
    )

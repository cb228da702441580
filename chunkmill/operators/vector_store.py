"""Persistent embedding cache, keyed by model and text, that avoids repeating paid calls after an outage or rerun."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import (
    MeasuredDataFrame,
    get_broadcast_threshold,
    ensure_checkpoint_dir,
    iter_slices,
    join_skewed,
    checkpoint_and_measure,
    add_row_numbers,
)
from chunkmill.remote import CALLS_PER_CORE_AND_SLICE, UnfinishedWorkError
from chunkmill.sources.keyed_table import KeyedTable

if TYPE_CHECKING:
    from chunkmill.operators.embedding import EmbeddingConfig

log = logging.getLogger(__name__)

_EMBEDDING_RESULTS_SCHEMA = (
    "digest binary, id string, call_no long, embedding array<float>, error string"
)


class VectorStore:
    """Embedding cache for one model, stored in its own subdirectory of ``folder`` to keep models separate.

    Embedding calls run in slices, and each slice is committed before the next starts. A call that exhausts its
    retries is recorded without affecting the others, but the run stops if every call in a slice fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        embedding: EmbeddingConfig,
        calls_per_slice: int | None = None,
    ):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.embedding = embedding
        self.failure_log = f"{folder}/failure_log"
        model_hash = hashlib.sha256(embedding.model.encode()).hexdigest()[:16]
        self.table = KeyedTable(
            spark,
            f"{folder}/model-{model_hash}",
            f"{_EMBEDDING_RESULTS_SCHEMA}, embedded_in int",
            key="digest",
        )
        n_tasks = embedding.n_tasks or spark.sparkContext.defaultParallelism
        self.calls_per_slice = calls_per_slice or CALLS_PER_CORE_AND_SLICE * n_tasks

    def add_to(self, chunks: DataFrame, order_by: Sequence[str] = ("id",)) -> DataFrame:
        """Add the ``embedding`` of each chunk's ``content`` and ``embedded_in``, the 1-based run that computed it.

        Uncached texts are deduplicated and sent in full batches, ordered by their first chunk in ``order_by``. If any
        is still missing afterwards, failed calls are written to ``failure_log`` and ``UnfinishedWorkError`` is raised.
        """
        digest = F.unhex(F.sha2(F.coalesce("content", F.lit("")), 256))
        chunks = chunks.drop("embedding").withColumn("digest", digest).checkpoint()
        digests = checkpoint_and_measure(chunks.select("digest").distinct())
        sort_key = F.struct(*order_by)
        cache_misses = (
            chunks.groupBy("digest")
            .agg(
                F.min(sort_key).alias("first"),
                F.min_by("id", sort_key).alias("id"),
                F.first("content").alias("content"),
            )
            .join(self._vectors(digests).select("digest"), "digest", "left_anti")
        )
        self._embed(add_row_numbers(cache_misses.orderBy("first", "digest"), "place"))
        # Each digest has one fixed-size vector, so the size can be estimated without materialising the vectors.
        n_bytes = digests.n_rows * 8 * (self.embedding.embedder.dimensions + 8)
        vectors = MeasuredDataFrame(
            self._vectors(digests),
            digests.n_rows,
            n_bytes <= get_broadcast_threshold(self.spark),
        )
        return join_skewed(chunks, vectors, ["digest"]).drop("digest")

    def _vectors(self, digests: MeasuredDataFrame) -> DataFrame:
        """Read cached vectors, filtering on small digest sets so an incremental run doesn't shuffle the whole cache."""
        cached = self.table.read(keys=digests.rows).filter(F.col("error").isNull())
        if digests.fits_broadcast:
            cached = cached.join(F.broadcast(digests.rows), "digest", "left_semi")
        return cached.select("digest", "embedding", "embedded_in")

    def _embed(self, texts: DataFrame) -> None:
        embedding = self.embedding
        run_no = self.table.notes().get("run_no", 0) + 1

        def embed_batch(batch: pa.Table) -> pa.Table:
            batch = batch.sort_by("place")
            outcome = embedding.attempt(
                batch["content"].to_pylist(), batch["call_no"][0].as_py()
            )
            failed = outcome.error is not None
            vectors = (
                [None] * batch.num_rows
                if failed
                else list(outcome.value.astype(np.float32))
            )
            return (
                batch.select(["digest", "id", "call_no"])
                .append_column("embedding", pa.array(vectors, pa.list_(pa.float32())))
                .append_column(
                    "error",
                    pa.array(
                        [repr(outcome.error) if failed else None] * len(batch),
                        pa.string(),
                    ),
                )
            )

        n_texts = texts.count()
        n_embedded = 0
        start_version = self.table.version()
        batched_texts = texts.withColumn(
            "call_no", F.floor(F.col("place") / embedding.batch_size)
        )
        for _, text_slice in iter_slices(
            batched_texts, "place", n_texts, self.calls_per_slice * embedding.batch_size
        ):
            # Repartition explicitly, or AQE would coalesce this small input into one task and run the calls serially.
            repartitioned = text_slice.repartition(
                embedding.n_tasks or self.spark.sparkContext.defaultParallelism,
                "call_no",
            )
            results = repartitioned.groupBy("call_no").applyInArrow(
                embed_batch, _EMBEDDING_RESULTS_SCHEMA
            )
            observation = Observation()
            results = results.observe(
                observation, F.count("embedding").alias("n_vectors")
            )
            self.table.append(
                results.withColumn("embedded_in", F.lit(run_no)),
                lambda _: {"run_no": run_no},
            )
            n_embedded += observation.get["n_vectors"]
            log.info("%d of %d missing texts are embedded", n_embedded, n_texts)
            if not observation.get["n_vectors"]:
                break

        _, added_rows = self.table.changes(start_version, self.table.version())
        failures = added_rows.filter(
            F.col("error").isNotNull() & (F.col("embedded_in") == run_no)
        )
        failures.select("call_no", "id", "error").write.parquet(
            self.failure_log, mode="overwrite"
        )
        if n_embedded < n_texts:
            n_remaining = n_texts - n_embedded
            error = failures.select("error").first().error
            raise UnfinishedWorkError(
                f"{n_remaining} texts have no vector yet after {error}; see {self.failure_log}"
            )

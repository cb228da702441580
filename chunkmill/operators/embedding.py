"""Compute chunk embeddings with an offline or hosted embedder, avoiding redundant calls."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chunkmill.cluster import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    join_skewed,
    new_folder,
    add_row_numbers,
    repartition_if_small,
)
from chunkmill.functions.chunks import ACCEPTED, validate_chunk
from chunkmill.functions.vectors import l1_norm, format_json_values, unit_rows
from chunkmill.operators.chunking import BpeTokenizer
from chunkmill.operators.indexing import get_latest_per_id
from chunkmill.operators.vector_store import VectorStore
from chunkmill.remote import (
    NO_QUOTA,
    CallOutcome,
    Quota,
    RetryPolicy,
    Service,
    extract_in_request_order,
)
from chunkmill.schema import (
    CHUNK_UPLOADS_SCHEMA,
    EMBED_BATCH_SIZE,
    EMBEDDING_DIMENSIONS,
    INDEX,
    MAX_MODEL_TOKENS,
    get_embedding_model,
    get_embedding_dimensions,
    with_embedding_metadata,
)
from chunkmill.sources.keyed_table import KeyedTable

# A run of letters and digits. Mirrors the search term pattern, because embedders work on Python strings.
TERM = re.compile(r"[^\W_]+")


class Embedder(Protocol):
    """A picklable callable that returns one vector of ``dimensions`` values per text, in input order.

    It may also define ``model`` to name the model, ``is_free`` to indicate that its vectors are not worth caching,
    and ``numbered_call(call_no, texts)`` to receive each call's sequence number within a run.
    """

    dimensions: int

    def __call__(self, texts: Sequence[str]) -> ArrayLike: ...


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of terms (Weinberger et al., 2009). Purely lexical, but free and offline.

    If ``scaled``, vectors are L2-normalized. Otherwise they hold integers, which float32 represents exactly.
    """

    dimensions: int = EMBEDDING_DIMENSIONS
    scaled: bool = True
    is_free = True

    @property
    def model(self) -> str:
        return "hashing" if self.scaled else "hashing-unscaled"

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        terms = [TERM.findall(text.lower()) for text in texts]
        hashes = np.fromiter(map(term_hash, chain.from_iterable(terms)), np.int64)
        row_indices = np.repeat(np.arange(len(texts)), list(map(len, terms)))
        sums = np.zeros((len(texts), self.dimensions))
        np.add.at(
            sums,
            (row_indices, hashes % self.dimensions),
            np.where(hashes < 2**31, 1.0, -1.0),
        )
        return unit_rows(sums) if self.scaled else sums


# The cache lives as long as the worker, so limit it to the common terms (about 3 MB).
@lru_cache(maxsize=1 << 14)
def term_hash(term: str) -> int:
    return int.from_bytes(
        hashlib.md5(term.encode(), usedforsecurity=False).digest()[:4]
    )


@dataclass(frozen=True)
class HostedEmbedder:
    """An embedder that sends ``{model, input}`` to a service and expects ``{data: [{index, embedding}]}``.

    A text over the model's token limit is split rather than truncated. Every part is embedded, and the result
    is their token-weighted mean, L2-normalized.
    """

    service: Service
    model: str
    dimensions: int = EMBEDDING_DIMENSIONS
    quota: Quota = NO_QUOTA
    tokenizer: BpeTokenizer = BpeTokenizer()
    max_tokens: int = MAX_MODEL_TOKENS
    max_inputs: int = EMBED_BATCH_SIZE

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        parts = [self._within_limit(text) for text in texts]
        inputs, token_counts = map(list, zip(*chain.from_iterable(parts)))
        vectors = []
        for start in range(0, len(inputs), self.max_inputs):
            batch = slice(start, start + self.max_inputs)
            with self.quota.request(sum(token_counts[batch])):
                response = self.service({"model": self.model, "input": inputs[batch]})
            vectors += extract_in_request_order(
                response["data"], "embedding", len(inputs[batch])
            )

        vectors = np.array(vectors, np.float64)
        n_parts = np.array(list(map(len, parts)))
        offsets = np.cumsum(n_parts) - n_parts
        means = unit_rows(
            np.add.reduceat(vectors * np.array(token_counts)[:, None], offsets)
        )
        return np.where(n_parts[:, None] == 1, vectors[offsets], means)

    def _within_limit(self, text: str) -> list[tuple[str, int]]:
        """Split text into (part, token count) pairs within the token limit, at word boundaries where possible."""
        n_tokens = len(self.tokenizer.encode(text))
        midpoint = len(text) // 2
        if n_tokens <= self.max_tokens or not midpoint:
            return [(text, n_tokens)]
        space_idx = text.rfind(" ", midpoint // 2 + 1, midpoint + 1)
        split_idx = space_idx if space_idx > 0 else midpoint
        return self._within_limit(text[:split_idx]) + self._within_limit(
            text[split_idx:]
        )


def offline_embedding_service(request: dict[str, Any]) -> dict[str, Any]:
    """Simulate a hosted model's response with hashed vectors, so that dry runs cost nothing."""
    vectors = HashingEmbedder()(request["input"])
    return {
        "data": [
            {"index": index, "embedding": vector}
            for index, vector in enumerate(vectors)
        ]
    }


@dataclass(frozen=True)
class EmbeddingConfig:
    """An embedder with the batch size and retry policy used to call it."""

    embedder: Embedder = HashingEmbedder()
    batch_size: int = EMBED_BATCH_SIZE
    retry: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"the batch size must be positive, not {self.batch_size}")

    @property
    def n_tasks(self) -> int | None:
        """The maximum number of tasks that may call the embedder, if its quota sets one."""
        return getattr(self.embedder, "quota", NO_QUOTA).n_tasks

    @property
    def is_free(self) -> bool:
        """Whether vectors are free to recompute and therefore not cached in a ``VectorStore``."""
        return getattr(self.embedder, "is_free", False)

    @cached_property
    def model(self) -> str:
        """The model identifier: its name (or a digest of the pickled embedder) and its dimensions."""
        name = (
            getattr(self.embedder, "model", None)
            or hashlib.sha256(cloudpickle.dumps(self.embedder)).hexdigest()
        )
        return f"{name}/{self.embedder.dimensions}"

    def index_for(self, schema: StructType) -> StructType:
        """Return the index schema with this model's identifier and dimensions in its metadata."""
        return with_embedding_metadata(schema, self.embedder.dimensions, self.model)

    def require_match(self, schema: StructType) -> None:
        """Raise if the index's dimensions or model differ, before any vector is paid for or compared."""
        if self.embedder.dimensions != get_embedding_dimensions(schema):
            raise ValueError(
                f"the embedder's width is {self.embedder.dimensions}, but the index's {get_embedding_dimensions(schema)}"
            )
        if get_embedding_model(schema) not in (None, self.model):
            raise ValueError(
                f"the index holds vectors of the model {get_embedding_model(schema)}, not of {self.model}"
            )

    def add_durably(
        self,
        chunks: DataFrame,
        output_dir: str,
        order_by: Sequence[str] = ("id",),
        for_snapshot: bool = False,
    ) -> DataFrame:
        """Like ``add_to``, but cache paid embeddings in the ``VectorStore`` at ``<output_dir>/vectors``.

        With ``for_snapshot``, free embeddings are returned already serialized, which saves a Python worker per task.
        """
        if self.is_free:
            return self.add_to(chunks, spelled_out=for_snapshot)
        return VectorStore(chunks.sparkSession, f"{output_dir}/vectors", self).add_to(
            chunks, order_by
        )

    def add_to(
        self, df: DataFrame, text_col: str = "content", spelled_out: bool = False
    ) -> DataFrame:
        """Add an ``embedding`` column for ``text_col``, using no more tasks than the embedder's quota allows."""
        partitioned = df.repartition(self.n_tasks) if self.n_tasks else df
        return partitioned.withColumn("embedding", self.of(text_col, spelled_out))

    def of(self, text_col: Column | str, spelled_out: bool = False) -> Column:
        """Return a column of embeddings. Only the text is sent to Python, and vectors stream back batch by batch.

        With ``spelled_out``, each vector is serialized to the JSON text that a snapshot stores.
        """

        @F.arrow_udf("string" if spelled_out else "array<float>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for start in range(0, len(texts), self.batch_size):
                    vectors = self.vectors(
                        texts[start : start + self.batch_size].to_pylist()
                    )
                    offsets = np.arange(
                        0, vectors.size + 1, self.embedder.dimensions, dtype=np.int32
                    )
                    vectors = pa.ListArray.from_arrays(
                        offsets, vectors.astype(np.float32).ravel()
                    )
                    yield format_json_values(vectors) if spelled_out else vectors

        # Mark the UDF nondeterministic so that Catalyst never duplicates a potentially paid call into a filter.
        return embed.asNondeterministic()(text_col)

    def vectors(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return one vector per text. Null and empty texts are not sent; they get the zero vector."""
        vectors = np.zeros((len(texts), self.embedder.dimensions))
        non_empty_indices = [i for i, text in enumerate(texts) if text]
        for start in range(0, len(non_empty_indices), self.batch_size):
            indices = non_empty_indices[start : start + self.batch_size]
            vectors[indices] = self.retry.call(
                self._checked_call, self.embedder, [texts[i] for i in indices]
            )
        return vectors

    def attempt(self, texts: Sequence[str | None], call_no: int) -> CallOutcome:
        """Make one numbered call with retries and return its outcome: the vectors or the last attempt's error."""
        numbered_call = getattr(self.embedder, "numbered_call", None)
        embed = partial(numbered_call, call_no) if numbered_call else self.embedder
        vectors = np.zeros((len(texts), self.embedder.dimensions))
        indices = np.flatnonzero(list(map(bool, texts)))

        def call_embedder() -> np.ndarray:
            if len(indices):
                vectors[indices] = self._checked_call(
                    embed, [texts[i] for i in indices]
                )
            return vectors

        return self.retry.attempt(call_embedder)

    def _checked_call(
        self, embed: Callable[[list[str]], ArrayLike], texts: list[str]
    ) -> np.ndarray:
        vectors = np.asarray(embed(texts), np.float64)
        expected_shape = (len(texts), self.embedder.dimensions)
        if vectors.shape != expected_shape:
            raise ValueError(
                f"the embedder returned vectors of shape {vectors.shape}, not {expected_shape}"
            )
        if not np.isfinite(vectors).all():
            raise ValueError("the embedder returned values that are not finite")
        return vectors


def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embedding: EmbeddingConfig = EmbeddingConfig(),
) -> DataFrame:
    """Write every chunk with a new embedding and return the non-zero vector components.

    Existing embeddings are ignored. Full vectors are written to ``chunks``; a chunk without terms gets the zero
    vector. After an outage of a paid model, a rerun with the same ``output_dir`` embeds only what is missing.
    """
    output_dir = output_dir or new_folder(spark, "embed-chunks")
    chunks = (
        spark.read.schema(INDEX)
        .parquet(f"{data_dir}/index_chunks.parquet")
        .drop("embedding")
    )
    embedded = embedding.add_durably(
        repartition_if_small(chunks, "id"), output_dir
    ).select(*INDEX.names)
    embedded.write.parquet(f"{output_dir}/chunks", mode="overwrite")
    return (
        spark.read.schema(embedded.schema)
        .parquet(f"{output_dir}/chunks")
        .select("id", F.posexplode("embedding").alias("dim", "weight"))
        .filter(F.col("weight") != 0)
        .withColumn("weight", F.col("weight").cast("double"))
    )


def embed_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embedder: HostedEmbedder = HostedEmbedder(
        offline_embedding_service, "offline-dry-run"
    ),
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Embed each distinct text once with a hosted model and write the chunks. Those without text get a null vector.

    Without an ``embedder`` this is a dry run against an offline service, as shown in the ``model`` column.
    """
    output_dir = output_dir or new_folder(spark, "embed-hosted")
    chunks = (
        spark.read.schema(INDEX)
        .parquet(f"{data_dir}/index_chunks.parquet")
        .drop("embedding")
    )
    has_text = (F.col("content") != "").eqNullSafe(True)
    embedded = EmbeddingConfig(embedder, embedder.max_inputs, retry).add_durably(
        repartition_if_small(chunks, "id").filter(has_text), output_dir
    )
    all_chunks = embedded.unionByName(
        chunks.filter(~has_text), allowMissingColumns=True
    ).select(*INDEX.names)
    all_chunks.write.parquet(f"{output_dir}/chunks", mode="overwrite")

    stored = spark.read.schema(all_chunks.schema).parquet(f"{output_dir}/chunks")
    return stored.select(
        "id",
        F.lit(embedder.model).alias("model"),
        F.array_size("embedding").alias("embedding_dims"),
        l1_norm(F.col("embedding")).alias("embedding_l1"),
    )


def backfill_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embedding: EmbeddingConfig = EmbeddingConfig(),
) -> DataFrame:
    """Embed only the index rows that have text but no vector, and upsert them. A rerun embeds nothing.

    Returns the whole index, with ``filled`` flagging the rows backfilled in this run.
    """
    output_dir = output_dir or new_folder(spark, "backfill")
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    if not index.exists():
        initial_rows = spark.read.schema(INDEX).parquet(
            f"{data_dir}/index_chunks.parquet"
        )
        index.replace(repartition_if_small(initial_rows, "id"))
    embedding.require_match(index.schema)

    unembedded = index.read().filter(
        F.col("embedding").isNull() & (F.col("content") != "")
    )
    index.upsert(embedding.add_durably(unembedded, output_dir))

    return (
        index.read()
        .select("id", "content", l1_norm(F.col("embedding")).alias("embedding_l1"))
        .join(
            broadcast_if_small(unembedded.select("id", F.lit(True).alias("filled"))),
            "id",
            "left",
        )
        .select("id", "content", F.isnotnull("filled").alias("filled"), "embedding_l1")
    )


def reuse_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing embeddings in queued chunks from indexed chunks with the same text.

    Uploads are written in one pass, partitioned by origin; those in ``uploads/origin=missing`` still need embedding.
    """
    output_dir = output_dir or new_folder(spark, "reuse-embeddings")
    index = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
    uploads = spark.read.schema(CHUNK_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/chunk_uploads.parquet"
    )

    ensure_checkpoint_dir(spark)
    has_vector = F.col("embedding").isNotNull()
    digest = F.sha2("content", 256)
    latest_uploads = get_latest_per_id(
        uploads.filter(validate_chunk() == ACCEPTED), ["upload_id"]
    )
    latest_uploads = latest_uploads.withColumn(
        "digest", F.when(~has_vector, digest)
    ).checkpoint()

    # Shuffle vectors only for the texts that need one, and at most one per text per task.
    candidates = index.filter(has_vector).select(
        digest.alias("digest"), "id", "embedding"
    )
    reusable_vectors = (
        join_skewed(
            candidates,
            latest_uploads.select("digest").distinct(),
            ["digest"],
            "left_semi",
        )
        .groupBy("digest")
        .agg(
            F.min("id").alias("donor_id"), F.min_by("embedding", "id").alias("donated")
        )
    )
    origin = (
        F.when(has_vector, "own")
        .when(F.col("donor_id").isNotNull(), "reused")
        .otherwise("missing")
    )
    filled_uploads = (
        join_skewed(latest_uploads, reusable_vectors, ["digest"], "left")
        .withColumns(
            {"origin": origin, "embedding": F.coalesce("embedding", "donated")}
        )
        .drop("digest", "donated")
    )
    filled_uploads.write.partitionBy("origin").parquet(
        f"{output_dir}/uploads", mode="overwrite"
    )

    stored = spark.read.schema(filled_uploads.schema).parquet(f"{output_dir}/uploads")
    return stored.select(
        "id",
        "upload_id",
        "origin",
        "donor_id",
        l1_norm(F.col("embedding")).alias("embedding_l1"),
    )


def embedding_batch_tokens(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = EMBED_BATCH_SIZE,
    tokenizer: BpeTokenizer = BpeTokenizer(),
) -> DataFrame:
    """Plan the requests for unembedded chunks, counting each request's tokens and its chunks over the model's limit.

    Chunks are batched in id order, so only the last batch can be partial.
    """
    index = spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet")
    unembedded = index.filter(
        F.col("embedding").isNull() & (F.col("content") != "")
    ).select("id", "content")

    # Checkpoint the counts first, so that sorting neither shuffles the text nor tokenizes it twice.
    ensure_checkpoint_dir(spark)
    token_counts = repartition_if_small(unembedded, "id").select(
        "id", F.size(tokenizer.token_ids(F.col("content"))).alias("n_tokens")
    )
    numbered = add_row_numbers(token_counts.checkpoint().orderBy("id"), "place")
    return numbered.groupBy(F.floor(F.col("place") / batch_size).alias("batch_no")).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").cast("int").alias("n_chunks"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").cast("long").alias("max_tokens"),
        F.count_if(F.col("n_tokens") > MAX_MODEL_TOKENS)
        .cast("int")
        .alias("n_over_limit"),
    )

"""Split documents into token windows that fit the limits of the index and the embedding model.

Python is needed only to find BPE token boundaries. Windowing, the byte limit and ids are Column expressions
evaluated within each document's row, so chunking never shuffles.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import in_portions, new_folder, repartition_if_small
from chunkmill.functions.chunks import build_chunk_id
from chunkmill.functions.text import (
    NON_SPACE,
    SPACE,
    normalize_plain_text,
    valid_or_null,
)
from chunkmill.operators.documents import (
    TABLE_ORDER,
    assembled_content,
    combine_sources,
    to_documents,
    to_numbered_documents,
)
from chunkmill.operators.enrichment import enrich, build_shareholder_lookup
from chunkmill.schema import (
    DOCUMENTS_SCHEMA,
    EMBED_BATCH_SIZE,
    MAX_CONTENT_BYTES,
    MAX_MODEL_TOKENS,
    METADATA_FIELDS,
    PAGES_SCHEMA,
    SEARCH_RESULTS_SCHEMA,
    SHAREHOLDER_RESULTS_SCHEMA,
    TEXT_REPORTS_SCHEMA,
    UPLOAD_BATCH_SIZE,
)

# Pre-tokenization regex of the 50,000-token byte-level vocabularies, applied before the BPE merges.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class ChunkRule:
    """Chunking configuration: windows of ``size`` tokens with a stride of ``size - overlap``.

    Windows shorter than ``min_tokens`` are dropped. A window larger than ``max_bytes`` is recursively split in
    half by token count until each chunk fits or is a single token.
    """

    size: int = 512
    overlap: int = 0
    min_tokens: int = 50
    max_bytes: int = MAX_CONTENT_BYTES

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"the overlap ({self.overlap}) must be at least 0 and below the size ({self.size})"
            )
        if self.min_tokens < 1 or self.max_bytes < 1:
            raise ValueError("the minimum and the byte cap must be positive")


@dataclass(frozen=True)
class BpeTokenizer:
    """Byte-level BPE tokenizer. Special-token strings are encoded as ordinary text.

    ``vocabulary`` is either a built-in tiktoken encoding such as ``cl100k_base``, which uses its own pattern, or
    a rank file that executors can read, used with ``pattern``. Specify a rank file by its path or URI, or by its
    base name within the executors' ``TOKENIZER_DIR`` directory.
    """

    vocabulary: str = "byte_bpe_50k"
    pattern: str = SPLIT_PATTERN

    def encode(self, text: str | None) -> np.ndarray:
        encoding, _ = _load_vocabulary(self.vocabulary, self.pattern)
        return encoding.encode_to_numpy(text or "", disallowed_special=()).view(
            np.int32
        )

    def token_ids(self, text: Column) -> Column:
        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in chain.from_iterable(map(in_portions, batches)):
                yield pa.array(
                    [self.encode(value.as_py()) for value in texts],
                    pa.list_(pa.int32()),
                )

        # Mark as nondeterministic so Catalyst does not copy the UDF into filters and encode each text twice.
        return token_ids.asNondeterministic()(text)

    def split(self, text: Column) -> Column:
        """Return an array with the end byte offset of each token."""

        @F.arrow_udf("array<int>")
        def token_ends(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in chain.from_iterable(map(in_portions, batches)):
                _, token_lengths = _load_vocabulary(self.vocabulary, self.pattern)
                end_offsets = [
                    token_lengths[self.encode(value.as_py())].cumsum(dtype=np.int32)
                    for value in texts
                ]
                yield pa.array(end_offsets, pa.list_(pa.int32()))

        return token_ends.asNondeterministic()(text)

    def require_vocabulary(self, spark: SparkSession) -> None:
        """Fail fast if the vocabulary is missing.

        Only executors need it, so if the driver cannot load it, try an executor before raising.
        """
        try:
            _load_vocabulary(self.vocabulary, self.pattern)
        except (LookupError, OSError) as error:
            try:
                spark.range(0, 1, 1, 1).select(
                    self.split(F.col("id").cast("string"))
                ).collect()
            except PythonException:
                raise LookupError(
                    f"the vocabulary {self.vocabulary} cannot be loaded: {error}"
                ) from error

    def text_of(
        self, utf8: Column, tokens: Column, first_token: Column, n_tokens: Column
    ) -> Column:
        """Return the text of a token range. Partial characters at its boundaries are replaced with U+FFFD."""
        start = F.zeroifnull(F.get(tokens, first_token - 1))
        end = F.get(tokens, first_token + n_tokens - 1)
        return F.make_valid_utf8(
            F.substring(utf8, start + 1, end - start).cast("string")
        )


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenizer that emits each word with its preceding whitespace. Requires no vocabulary or Python UDF."""

    def split(self, text: Column) -> Column:
        """Return an array of token strings, dropping the text's leading and trailing whitespace."""
        return F.regexp_extract_all(
            text, F.lit(rf"\G(?:\A{SPACE}*+)?+({SPACE}*+{NON_SPACE}+)"), 1
        )

    def require_vocabulary(self, spark: SparkSession) -> None:
        """No-op: this tokenizer has no vocabulary."""

    def text_of(
        self, utf8: Column, tokens: Column, first_token: Column, n_tokens: Column
    ) -> Column:
        return F.array_join(F.slice(tokens, first_token + 1, n_tokens), "")


Tokenizer = BpeTokenizer | WordTokenizer


@cache
def _load_vocabulary(
    vocabulary: str, pattern: str
) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Load the encoder and the byte length of each token. Cached per Python worker."""
    if vocabulary in tiktoken.list_encoding_names():
        definition = tiktoken.registry.ENCODING_CONSTRUCTORS[vocabulary]()
        pattern = definition["pat_str"]
        ranks = definition["mergeable_ranks"]
    else:
        if "/" not in vocabulary:
            if "TOKENIZER_DIR" not in os.environ:
                raise LookupError(
                    f"set TOKENIZER_DIR to the folder that holds {vocabulary}.tiktoken"
                )
            vocabulary = f"{os.environ['TOKENIZER_DIR']}/{vocabulary}.tiktoken"
        filesystem, path = fs.FileSystem.from_uri(vocabulary)
        with filesystem.open_input_stream(path) as stream:
            entries = stream.read().split()
        ranks = dict(zip(map(base64.b64decode, entries[::2]), map(int, entries[1::2])))

    # Before a lookahead, the regex engine saves a backtracking state per character and overflows its stack on a
    # million spaces. This equivalent pattern saves only one state per 256 characters.
    pattern = pattern.replace(r"\s+(?!\S)", r"(?:\s{256})*\s{1,256}(?!\S)")
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    encoding = tiktoken.Encoding(
        vocabulary,
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    token_lengths = np.zeros(encoding.n_vocab, np.int32)
    token_lengths[list(ranks.values())] = list(map(len, ranks))
    return encoding, token_lengths


def with_pieces(
    documents: DataFrame,
    rule: ChunkRule = ChunkRule(),
    tokenizer: Tokenizer = BpeTokenizer(),
    sizes: Sequence[int] = (),
) -> DataFrame:
    """Replace ``content`` with ``n_document_tokens`` and ``pieces``, an array of chunks.

    Each chunk has its window's ``token_offset``, a ``suffix`` recording its splits, ``n_tokens`` and ``content``.
    If given, ``sizes`` overrides ``rule.size``: each document is tokenized once and chunked once per ``chunk_size``.
    """
    tokenized = (
        documents.withColumn("_tokens", tokenizer.split(F.col("content")))
        .withColumn("n_document_tokens", F.zeroifnull(F.array_size("_tokens")))
        .withColumn(
            "chunk_size", F.explode(F.lit(list(sizes))) if sizes else F.lit(rule.size)
        )
    )
    # Spark copies a binary column on every read, so reading it per window would take quadratic time on long
    # documents. Binding it to a lambda argument reads the bytes only once.
    chunks = F.flatten(
        F.transform(
            F.array(F.col("content").cast("binary")),
            lambda utf8: _split_into_pieces(utf8, rule, tokenizer),
        )
    )
    return tokenized.withColumn("pieces", chunks).drop("content", "_tokens")


def _split_into_pieces(utf8: Column, rule: ChunkRule, tokenizer: Tokenizer) -> Column:
    """Build the chunk array for a tokenized document, dropping short windows and splitting oversize ones."""
    size = F.col("chunk_size")
    n_document_tokens = F.col("n_document_tokens")

    def build_chunk(
        token_offset: Column, first_token: Column, n_tokens: Column, suffix: Column
    ) -> Column:
        return F.struct(
            token_offset.alias("token_offset"),
            first_token.alias("first_token"),
            suffix.alias("suffix"),
            n_tokens.alias("n_tokens"),
            tokenizer.text_of(utf8, F.col("_tokens"), first_token, n_tokens).alias(
                "content"
            ),
        )

    def build_window(start: Column) -> Column:
        return build_chunk(
            start, start, F.least(size, n_document_tokens - start), F.lit("")
        )

    def split_if_oversize(chunk: Column) -> Column:
        offset, first_token, suffix, n = (
            chunk[name]
            for name in ("token_offset", "first_token", "suffix", "n_tokens")
        )
        n_left = F.shiftright(n, 1)
        halves = F.array(
            build_chunk(offset, first_token, n_left, F.concat(suffix, F.lit("_a"))),
            build_chunk(
                offset, first_token + n_left, n - n_left, F.concat(suffix, F.lit("_b"))
            ),
        )
        return F.when(
            (F.octet_length(chunk["content"]) > rule.max_bytes) & (n > 1), halves
        ).otherwise(F.array(chunk))

    starts = F.sequence(F.lit(0), n_document_tokens, size - rule.overlap)
    valid_starts = F.filter(
        starts,
        lambda start: F.least(size, n_document_tokens - start) >= rule.min_tokens,
    )
    # Each pass halves every oversize chunk, so log2(size) passes reach single tokens. Most documents need
    # none, since they would fit the byte limit even if every byte became a replacement character.
    n_passes = F.when(
        F.octet_length(utf8) > rule.max_bytes // 3, F.ceil(F.log2(size)).cast("int")
    ).otherwise(0)
    return F.aggregate(
        F.array_repeat(F.lit(0), n_passes),
        F.transform(valid_starts, build_window),
        lambda acc, _: F.flatten(F.transform(acc, split_if_oversize)),
    )


def split_into_chunks(
    documents: DataFrame,
    ordinal: Column,
    rule: ChunkRule = ChunkRule(),
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Split ``content`` into one row per chunk, with a chunk ``id`` and the document's other columns."""
    passthrough_columns = [name for name in documents.columns if name != "content"]
    return (
        with_pieces(documents, rule, tokenizer)
        # An inner explode would make Catalyst filter out empty arrays first, chunking each document twice.
        .select(*passthrough_columns, F.inline_outer("pieces"))
        .filter(F.col("token_offset").isNotNull())
        .withColumn(
            "id", build_chunk_id(ordinal, F.col("token_offset"), F.col("suffix"))
        )
        .drop("first_token")
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer: BpeTokenizer = BpeTokenizer()
) -> DataFrame:
    """Tokenize each document's raw text and return its token ids and token count."""
    documents = (
        spark.read.schema(DOCUMENTS_SCHEMA)
        .parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
    )
    encoded = repartition_if_small(documents, "doc_id").withColumn(
        "ids", tokenizer.token_ids(F.col("text"))
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.array_join(F.col("ids").cast("array<string>"), " ").alias("token_ids"),
    )


def chunk_documents(
    spark: SparkSession,
    data_dir: str,
    rule: ChunkRule = ChunkRule(),
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Split the cleaned, enriched source rows into chunks. Ids are derived from ``row_id``, so they are stable.

    Every chunk includes its row's metadata. Chunks split from an oversize window share its ``token_offset``.
    """
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )

    documents = to_documents(
        enrich(
            repartition_if_small(rows, "row_id"), build_shareholder_lookup(lookup_rows)
        )
    )
    chunks = split_into_chunks(documents, F.col("row_id"), rule, tokenizer)
    return chunks.select(
        "id",
        "row_id",
        "token_offset",
        "n_tokens",
        *METADATA_FIELDS,
        "actionnaires",
        "content",
    )


def chunk_by_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ChunkRule = ChunkRule(),
) -> DataFrame:
    """Chunk a plain text table by words. Single words over the byte limit go to ``oversize_tokens`` instead.

    Whitespace between words is preserved, so concatenating a document's chunks reconstructs its text, except
    for a trailing window below the minimum length.
    """
    output_dir = output_dir or new_folder(spark, "word-chunks")
    texts = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")

    documents = repartition_if_small(texts, "doc_id").select(
        "doc_id",
        valid_or_null(F.col("lang")).alias("page_language"),
        F.col("text").alias("content"),
    )
    chunks = split_into_chunks(documents, F.col("doc_id"), rule, WordTokenizer())
    chunks = chunks.withColumn("fits", F.octet_length("content") <= rule.max_bytes)
    chunks.write.parquet(f"{output_dir}/pieces", mode="overwrite")

    chunks = spark.read.schema(chunks.schema).parquet(f"{output_dir}/pieces")
    oversize = chunks.filter(~F.col("fits")).select(
        "id", "doc_id", F.octet_length("content").alias("n_bytes")
    )
    oversize.write.parquet(f"{output_dir}/oversize_tokens", mode="overwrite")
    return chunks.filter(F.col("fits")).select(
        "id", "doc_id", "token_offset", "n_tokens", "page_language", "content"
    )


def chunk_with_overlap(
    spark: SparkSession, data_dir: str, size: int = 512, overlap: int = 64
) -> DataFrame:
    """Split the reports into overlapping windows to preserve context across chunk boundaries."""
    rule = ChunkRule(size, overlap)
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )
    documents = repartition_if_small(reports, "path").select(
        "path", normalize_plain_text(F.col("body")).alias("content")
    )
    chunks = split_into_chunks(documents, F.col("path"), rule)
    return chunks.select("path", "token_offset", "suffix", "n_tokens", "content")


def split_oversize_chunks(
    spark: SparkSession,
    data_dir: str,
    rule: ChunkRule = ChunkRule(size=MAX_MODEL_TOKENS),
) -> DataFrame:
    """Split the reports into maximum-size word windows, then halve those until they fit the byte limit.

    ``fits`` is false only for a single word over the limit, which cannot be split and is returned unchanged.
    """
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )
    documents = repartition_if_small(reports, "path").select(
        "path", normalize_plain_text(F.col("body")).alias("content")
    )
    n_bytes = F.octet_length("content").cast("long")
    return split_into_chunks(documents, F.col("path"), rule, WordTokenizer()).select(
        "path",
        "token_offset",
        "suffix",
        "n_tokens",
        n_bytes.alias("n_bytes"),
        (n_bytes <= rule.max_bytes).alias("fits"),
        "content",
    )


def chunk_web_pages(
    spark: SparkSession, data_dir: str, rule: ChunkRule = ChunkRule()
) -> DataFrame:
    """Chunk raw web pages for indexing, using their HTML as the content and their URL as the link."""
    pages = spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")
    sources = repartition_if_small(pages, "page_id").withColumnRenamed(
        "url", "search_result_link"
    )
    documents = to_documents(
        sources, content_fields=["html"], metadata_fields=["search_result_link"]
    )
    chunks = split_into_chunks(documents, F.col("page_id"), rule)
    return chunks.select("id", "page_id", "search_result_link", "n_tokens", "content")


def chunk_ids(
    spark: SparkSession, data_dir: str, rule: ChunkRule = ChunkRule()
) -> DataFrame:
    """Map every chunk id of a full ingest to its source row or report and its token range."""
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )

    sources = combine_sources(rows, reports).drop("name", "filename", *METADATA_FIELDS)
    documents = to_numbered_documents(sources, TABLE_ORDER, metadata_fields=())
    chunks = split_into_chunks(documents, F.col("doc_idx"), rule)
    return chunks.select(
        "id", *TABLE_ORDER, "doc_idx", "token_offset", "suffix", "n_tokens"
    )


def drop_short_chunks(
    spark: SparkSession, data_dir: str, rule: ChunkRule = ChunkRule()
) -> DataFrame:
    """Return the windows shorter than ``rule.min_tokens``, so that the dropped text can be reviewed."""
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )

    documents = to_documents(
        repartition_if_small(combine_sources(rows, reports), *TABLE_ORDER)
    ).select(*TABLE_ORDER, "content")
    unfiltered = with_pieces(
        documents, ChunkRule(rule.size, rule.overlap, 1, rule.max_bytes)
    )
    window_tokens = F.least(
        F.lit(rule.size), F.col("n_document_tokens") - F.col("token_offset")
    )
    return (
        unfiltered.select(*TABLE_ORDER, "n_document_tokens", F.inline_outer("pieces"))
        .filter(F.col("token_offset").isNotNull() & (window_tokens < rule.min_tokens))
        .select(*TABLE_ORDER, "token_offset", "suffix", "n_tokens", "content")
    )


def dropped_content(
    spark: SparkSession,
    data_dir: str,
    size: int = 512,
    min_tokens: int = 50,
    tokenizer: BpeTokenizer = BpeTokenizer(),
) -> DataFrame:
    """List the source rows and reports whose text is fully or partly excluded from the index, with the reason.

    The reason is 'empty', 'too_short' (under ``min_tokens``) or 'short_tail' (only the last window is too short).
    ``n_lost`` is the number of dropped tokens.
    """
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )

    content = F.coalesce("file_text", assembled_content())
    n_tokens = F.col("n_tokens")
    n_lost = F.col("n_lost")
    reason = (
        F.when(n_tokens == 0, "empty")
        .when(n_tokens < min_tokens, "too_short")
        .otherwise("short_tail")
    )
    return (
        repartition_if_small(combine_sources(rows, reports), *TABLE_ORDER)
        .select(
            *TABLE_ORDER,
            F.size(tokenizer.token_ids(content)).cast("long").alias("n_tokens"),
        )
        .withColumn("n_lost", (n_tokens % size).cast("int"))
        .filter((n_tokens == 0) | n_lost.between(1, min_tokens - 1))
        .select(*TABLE_ORDER, reason.alias("reason"), "n_tokens", "n_lost")
    )


def compare_chunk_sizes(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (256, 512, 1024, 2048, MAX_MODEL_TOKENS),
) -> DataFrame:
    """Report the number of chunks, dropped tokens and API calls for each candidate chunk size.

    The corpus is cleaned and tokenized once for all sizes.
    """
    rows = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    reports = spark.read.schema(TEXT_REPORTS_SCHEMA).parquet(
        f"{data_dir}/text_reports.parquet"
    )

    documents = to_documents(
        repartition_if_small(combine_sources(rows, reports), *TABLE_ORDER)
    ).select("content")
    split_chunks = F.filter("pieces", lambda chunk: chunk["suffix"] != "")
    document_stats = with_pieces(documents, sizes=sizes).select(
        "chunk_size",
        "n_document_tokens",
        F.size("pieces").alias("n_chunks"),
        F.size(F.array_distinct(split_chunks["token_offset"])).alias("n_halved"),
        F.aggregate(
            "pieces", F.lit(0), lambda acc, chunk: acc + chunk["n_tokens"]
        ).alias("kept_tokens"),
    )
    # Add a zero-filled row per size so that every size is reported even when there are no documents.
    placeholder_rows = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(sizes))).alias("chunk_size")
    )
    n_chunks = F.sum("n_chunks")
    return (
        document_stats.unionByName(placeholder_rows, allowMissingColumns=True)
        .fillna(0)
        .groupBy("chunk_size")
        .agg(
            F.count_if(F.col("n_chunks") > 0).alias("n_documents"),
            n_chunks.alias("n_chunks"),
            F.sum("n_halved").alias("n_halved"),
            F.sum("kept_tokens").alias("kept_tokens"),
            F.sum(F.col("n_document_tokens") - F.col("kept_tokens")).alias(
                "lost_tokens"
            ),
            F.ceil(n_chunks / EMBED_BATCH_SIZE).alias("embedding_calls"),
            F.ceil(n_chunks / UPLOAD_BATCH_SIZE).alias("upload_calls"),
        )
    )

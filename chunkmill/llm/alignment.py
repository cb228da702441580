"""Align two tokenizations of the same texts for cross-tokenizer distillation.

Tokens on both sides are converted to byte ranges. In each batch, ``pandas.merge_asof``, keyed by document, matches
each token's start offset to the covering token on the other side. The union of both directions is the set of
overlapping pairs. A pair that ends at the same byte is a link, and links split both sequences into groups that
decode to the same text.

Tokenization dominates the cost, so each task caches token IDs per word.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.cluster import join_skewed, new_folder, repartition_if_small
from chunkmill.llm.corpus import deduplicate_by_doc_id, text_slices

_LIST_COLUMNS = ("a_ids", "b_ids", "overlap_a", "overlap_b", "link_a", "link_b")
ALIGNMENT_SCHEMA = "doc_id long, " + ", ".join(
    f"{name} array<int>" for name in _LIST_COLUMNS
)
_SUMMARY_SCHEMA = (
    "doc_id long, n_a long, n_b long, groups_sha256 string, linked_ids array<long>"
)

_SLICE_BYTES = 1 << 20
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 64
# UTF-8 lead bytes that cannot start whitespace. All non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0x100)]
)


class Reduction(NamedTuple):
    """A function that reduces each batch of alignments, and its output schema."""

    function: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


class _Vocabulary:
    """A tokenizer and its mapping from token ID to bytes. ``encode`` expects texts with a leading space."""

    def __init__(
        self, token_bytes: list[bytes], encode: Callable[[list[str]], list[list[int]]]
    ):
        if any(re.search(rb"[!-~] ", token) for token in token_bytes):
            raise ValueError(
                "tokenizers with tokens that span several words are not supported"
            )
        self.token_bytes = token_bytes
        self.encode = encode
        self.lengths = np.array(list(map(len, token_bytes)))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return packed token IDs per word, empty if they do not round-trip. Batched to reduce call overhead."""
        batches = [
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        encoded = self.encode([b"".join(batch).decode() for batch in batches])
        return list(chain.from_iterable(map(self._ids_per_word, batches, encoded)))

    def _ids_per_word(self, words: list[bytes], ids: list[int]) -> list[bytes]:
        if b"".join(map(self.token_bytes.__getitem__, ids)) == b"".join(words):
            id_array = np.array(ids, np.int32)
            word_ends = np.cumsum(list(map(len, words)))
            token_ends = self.lengths[id_array].cumsum()
            last_token_idx = np.searchsorted(token_ends, word_ends)
            if np.array_equal(token_ends[last_token_idx], word_ends):
                packed = id_array.tobytes()
                return [
                    packed[start:end]
                    for start, end in pairwise([0, *(4 * last_token_idx + 4).tolist()])
                ]
        return (
            [b""]
            if len(words) == 1
            else [self.encode_words([word])[0] for word in words]
        )


def _load_byte_level_vocabulary(path: str) -> _Vocabulary:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    if not isinstance(tokenizer.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel):
        raise ValueError(f"{path} is not a byte-level tokenizer")
    tokenizer.encode_special_tokens = True

    # Printable bytes map to themselves; the rest map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable)), start=256)
    )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return _Vocabulary(
        [
            token.translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
    )


def _load_sentencepiece_vocabulary(path: str) -> _Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def get_token_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    # SentencePiece adds the leading space itself.
    return _Vocabulary(
        list(map(get_token_bytes, range(model.get_piece_size()))),
        lambda texts: model.encode([text[1:] for text in texts], num_threads=1),
    )


@cache
def _load_vocabulary(file: str) -> _Vocabulary:
    if "/" not in file:
        if "TOKENIZER_DIR" not in os.environ:
            raise LookupError(f"set TOKENIZER_DIR to the folder that holds {file}")
        file = f"{os.environ['TOKENIZER_DIR']}/{file}"
    return (
        _load_byte_level_vocabulary(file)
        if file.endswith(".json")
        else _load_sentencepiece_vocabulary(file)
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each text with a space and split it into words. Return the words and their row indices.

    Texts are split before each single space that precedes a visible character. No token crosses such a
    boundary, and the text on either side of it tokenizes independently.
    """
    prefixed = [
        b" " + text if text else b""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    text_ends = np.cumsum(list(map(len, prefixed)))
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = ~is_space[:-2] & is_space[1:-1] & _IS_VISIBLE[data[2:]]
    is_boundary[0] = is_boundary[text_ends] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return pc.dictionary_encode(words), np.searchsorted(
        text_ends, offsets[:-1], side="right"
    )


class _Tokens(NamedTuple):
    """One tokenizer's output for a batch: each token's ID, row index and byte range within the batch."""

    ids: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Encoder:
    """Encodes texts with two vocabularies. A text that fails to round-trip in one gets no tokens from either."""

    def __init__(self, *files: str):
        self.vocabularies = list(map(_load_vocabulary, files))
        self.remembered: dict[bytes, tuple[bytes, ...]] = {}

    def __call__(self, texts: pa.Array) -> Iterator[_Tokens]:
        words, rows = _pretokenize(texts)
        unique_words = words.dictionary.to_pylist()
        indices = words.indices.to_numpy()
        if len(self.remembered) > _WORD_CACHE_SIZE:
            self.remembered.clear()
        uncached = [word for word in unique_words if word not in self.remembered]
        self.remembered.update(
            zip(
                uncached,
                zip(*(vocab.encode_words(uncached) for vocab in self.vocabularies)),
            )
        )

        encodings = list(map(self.remembered.__getitem__, unique_words))
        is_lossless = np.fromiter(map(all, encodings), bool, len(encodings))[indices]
        in_valid_row = ~np.isin(rows, rows[~is_lossless])
        indices = indices[in_valid_row]
        rows = rows[in_valid_row]
        for side, vocab in enumerate(self.vocabularies):
            packed = [ids[side] for ids in encodings]
            n_ids = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            ids = np.asarray(
                _to_list_array(np.frombuffer(b"".join(packed), np.int32), n_ids)
                .take(indices)
                .flatten()
            )
            lengths = vocab.lengths[ids]
            ends = lengths.cumsum()
            yield _Tokens(ids, np.repeat(rows, n_ids[indices]), ends - lengths, ends)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _find_covering_tokens(left: _Tokens, right: _Tokens) -> np.ndarray:
    """For each token in ``left``, return the index of the token in ``right`` that contains its first byte."""
    left_pdf = pd.DataFrame({"row": left.rows, "start": left.starts}, copy=False)
    right_pdf = pd.DataFrame(
        {"row": right.rows, "start": right.starts, "token": np.arange(len(right.ids))},
        copy=False,
    )
    return pd.merge_asof(left_pdf, right_pdf, on="start", by="row")["token"].to_numpy(
        np.int64
    )


def _align(doc_ids: pa.Array, a: _Tokens, b: _Tokens) -> pa.RecordBatch:
    # The sum of both token indices strictly increases across overlaps, so it sorts and deduplicates the union.
    a_indices = np.arange(len(a.ids))
    a_to_b = _find_covering_tokens(a, b)
    b_to_a = _find_covering_tokens(b, a)
    a_by_sum = np.full(len(a.ids) + len(b.ids), -1)
    a_by_sum[a_indices + a_to_b] = a_indices
    a_by_sum[b_to_a + np.arange(len(b.ids))] = b_to_a
    index_sums = np.flatnonzero(a_by_sum >= 0)
    overlap_a = a_by_sum[index_sums]
    overlap_b = index_sums - overlap_a

    rows = a.rows[overlap_a]
    is_link = a.ends[overlap_a] == b.ends[overlap_b]
    bounds = np.arange(len(doc_ids) + 1)
    n_a, n_b, n_overlaps, n_links = (
        np.diff(idx.searchsorted(bounds))
        for idx in (a.rows, b.rows, rows, rows[is_link])
    )
    positions = [
        (idx - (n.cumsum() - n)[rows]).astype(np.int32)
        for idx, n in ((overlap_a, n_a), (overlap_b, n_b))
    ]
    list_columns = [
        _to_list_array(a.ids, n_a),
        _to_list_array(b.ids, n_b),
        *(_to_list_array(side, n_overlaps) for side in positions),
        *(_to_list_array(side[is_link], n_links) for side in positions),
    ]
    return pa.record_batch([doc_ids, *list_columns], ["doc_id", *_LIST_COLUMNS])


def align_tokens(
    docs_df: DataFrame,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
    reduction: Reduction | None = None,
) -> DataFrame:
    """Encode each text with both tokenizers, with a leading space and no special tokens, and align the results.

    A tokenizer is a byte-level ``.json`` or a SentencePiece model, specified by its path on the executors or its
    filename in ``TOKENIZER_DIR``. Returns ``doc_id``, ``a_ids`` and ``b_ids``, the token positions of all
    overlapping pairs in ``overlap_a`` and ``overlap_b``, and those of the pairs that end a group in ``link_a`` and
    ``link_b``. The output is ten times the size of the text, so an optional ``reduction`` can shrink it within the
    same task.

    Texts that are null or empty, or that fail to round-trip through either tokenizer, yield empty lists. Identical
    texts yield identical results, and texts are never truncated. Document IDs are handled by
    ``deduplicate_by_doc_id``, other columns are ignored, and empty input yields an empty DataFrame.
    """
    reduce_fn, schema = reduction or Reduction(
        lambda alignments: alignments, ALIGNMENT_SCHEMA
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_a, tokenizer_b)
        for batch in batches:
            for batch_slice in text_slices(batch, _SLICE_BYTES):
                yield reduce_fn(
                    _align(batch_slice["doc_id"], *encoder(batch_slice["text"]))
                )

    texts_df = deduplicate_by_doc_id(
        docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    return repartition_if_small(texts_df, "doc_id").mapInArrow(align_partition, schema)


@cache
def _build_id_strings(n_bits: int) -> pa.Array:
    """Build a lookup table of every ``n_bits``-bit token ID in decimal, with each of the three trailing delimiters."""
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(1 << n_bits) for sep in ",|;"],
        pa.large_string(),
    )


def _summarize(alignments: pa.RecordBatch) -> pa.RecordBatch:
    """Return each document's token counts, the SHA-256 of its groups, and each link's ID pair packed as an int64."""
    n_links = alignments["link_a"].value_lengths().to_numpy()
    sides = []
    for side in "ab":
        ids = alignments[f"{side}_ids"]
        links = alignments[f"link_{side}"]
        offsets = ids.offsets.to_numpy().astype(np.int64)
        sides.append(
            (
                np.asarray(ids.values),
                offsets,
                np.asarray(links.values) + np.repeat(offsets[:-1], n_links),
            )
        )
    (a_ids, a_offsets, a_link_idx), (b_ids, b_offsets, b_link_idx) = sides

    # Each group is serialized as its A tokens followed by its B tokens, so runs of A and B alternate.
    run_lengths = np.stack(
        [np.diff(a_link_idx, prepend=-1), np.diff(b_link_idx, prepend=-1)], axis=1
    ).ravel()
    is_a = np.repeat(np.tile([True, False], len(a_link_idx)), run_lengths)
    indices = np.empty(len(is_a), np.int32)
    run_ends = run_lengths.cumsum() - 1
    indices[is_a], indices[~is_a] = 3 * a_ids, 3 * b_ids
    indices[run_ends[::2]] += 1
    indices[run_ends[1::2]] += 2
    _, byte_offsets, data = (
        _build_id_strings(int(indices.max(initial=0) // 3).bit_length())
        .take(indices)
        .buffers()
    )
    doc_offsets = np.frombuffer(byte_offsets, np.int64)[a_offsets + b_offsets].tolist()
    return pa.record_batch(
        {
            "doc_id": alignments["doc_id"],
            "n_a": np.diff(a_offsets),
            "n_b": np.diff(b_offsets),
            "groups_sha256": [
                hashlib.sha256(data[start : end - 1]).hexdigest() if end > start else ""
                for start, end in pairwise(doc_offsets)
            ],
            "linked_ids": _to_list_array(
                a_ids[a_link_idx].astype(np.int64) << 32 | b_ids[b_link_idx], n_links
            ),
        }
    )


def count_links(summaries_df: DataFrame) -> DataFrame:
    """Return each linked ``pair`` with ``a_id``, ``b_id``, ``count`` and ``is_best`` (most frequent for its ``b_id``).

    One token of a link is a suffix of the other, so the result size is bounded by the vocabularies, not the corpus.
    """
    return (
        summaries_df.select(F.explode("linked_ids").alias("pair"))
        .groupBy("pair")
        .count()
        .withColumns(
            {
                "a_id": F.shiftright("pair", 32),
                "b_id": F.col("pair").bitwiseAND(2**32 - 1),
            }
        )
        .withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def map_vocabularies(alignments: DataFrame) -> DataFrame:
    """Map each linked ``b_id`` in the output of ``align_tokens`` to its most frequently linked ``a_id``.

    The mapping projects one model's logits onto the other's vocabulary. It includes each token's ``n_links`` and
    the chosen ID's ``share`` of them. Ties go to the smaller ID, and the result is empty if there are no links.
    Map-side aggregation keeps frequent tokens from causing skew.
    """

    def pack_id_pair(a_index: Column, b_index: Column) -> Column:
        return F.shiftleft(F.get("a_ids", a_index).cast("long"), 32) + F.get(
            "b_ids", b_index
        )

    counts_df = count_links(
        alignments.select(
            F.zip_with("link_a", "link_b", pack_id_pair).alias("linked_ids")
        )
    )
    return counts_df.groupBy("b_id").agg(
        F.min(F.when(F.col("is_best"), F.col("a_id"))).alias("a_id"),
        F.sum("count").alias("n_links"),
        (F.max("count") / F.sum("count")).alias("share"),
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token alignment statistics and the corpus frequency of its links."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    staging_dir = new_folder(spark, "alignments")
    align_tokens(
        docs_df, reduction=Reduction(_summarize, _SUMMARY_SCHEMA)
    ).write.parquet(staging_dir)
    summaries_df = spark.read.schema(_SUMMARY_SCHEMA).parquet(staging_dir)

    links_df = summaries_df.select("doc_id", F.explode("linked_ids").alias("pair"))
    doc_stats_df = (
        join_skewed(
            links_df,
            count_links(summaries_df).select("pair", "count", "is_best"),
            ["pair"],
        )
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if("is_best").alias("n_best"),
            F.sum("count").alias("count_sum"),
        )
    )
    return (
        summaries_df.drop("linked_ids")
        .join(doc_stats_df, "doc_id", "left")
        .fillna(0)
        .select(
            "doc_id",
            "n_a",
            "n_b",
            F.col("n_links").alias("n_groups"),
            *doc_stats_df.columns[1:],
            "groups_sha256",
        )
    )

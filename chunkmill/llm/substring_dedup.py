"""Remove passages that occur earlier in the corpus, using sharded Aho-Corasick automata.

Fingerprint matching finds candidate duplicate passages, and each is extracted from its earlier occurrence as a
phrase. A large corpus has too many phrases for one automaton, and scanning all texts once per automaton would not
scale. Instead, each shard of documents gets an automaton containing only its candidate phrases, so every document
is scanned by a single automaton. Words are removed only when they fall within an exact phrase match.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import ensure_checkpoint_dir, join_skewed
from chunkmill.llm.corpus import (
    WORD,
    dictionary_encode_words,
    deduplicate_by_doc_id,
    text_slices,
)
from chunkmill.llm.distributed import early_shuffle_cleanup
from chunkmill.llm.repeats import (
    SPANS_TYPE,
    WORDS,
    find_duplicate_windows,
    mask_to_spans,
)

# Bytes of text per automaton. Child nodes are searched linearly, so smaller automata are faster.
_SHARD_BYTES = 1 << 20
# Phrases are split at fixed block boundaries in their source, so each block is fetched once however many use it.
_BLOCK_WINDOWS = 256

# DuckDB SQL equivalent of ``repeated_passages``.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM words
), repeats AS (
    SELECT *, len(phrase) = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def find_repeated_phrases(docs: DataFrame, min_words: int) -> DataFrame:
    """Return candidate duplicate ``phrases`` per ``doc_id``, each with the position of an earlier occurrence."""
    start, block = F.col("twin_start"), F.col("block")
    end = start + F.col("n_windows")
    overlapping_blocks = F.sequence(
        start - start % _BLOCK_WINDOWS, end - 1, F.lit(_BLOCK_WINDOWS)
    )
    phrase_start = F.greatest(start, block)
    n_words = F.least(end, block + _BLOCK_WINDOWS) - phrase_start + (min_words - 1)
    candidate_spans = (
        find_duplicate_windows(docs, min_words, WORDS)
        .withColumn("block", F.explode(overlapping_blocks))
        .select(
            "doc_id",
            "twin_doc",
            "block",
            phrase_start.alias("twin_start"),
            n_words.cast("int").alias("n_words"),
        )
        .distinct()
        .checkpoint()
    )

    def extract_block(block_start: Column) -> Column:
        words = F.slice(
            "words", (block_start + 1).cast("int"), _BLOCK_WINDOWS + min_words - 1
        )
        return F.struct(
            block_start.alias("block"), F.array_join(words, " ").alias("block_text")
        )

    referenced_blocks = candidate_spans.groupBy("twin_doc").agg(
        F.collect_set("block").alias("blocks")
    )
    block_texts = (
        docs.join(referenced_blocks, F.col("doc_id") == F.col("twin_doc"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
        .select("twin_doc", F.inline(F.transform("blocks", extract_block)))
    )
    phrase = F.array_join(
        F.slice(F.split("block_text", " "), (start - block + 1).cast("int"), "n_words"),
        " ",
    )
    return (
        join_skewed(candidate_spans, block_texts, ["twin_doc", "block"])
        .groupBy("doc_id")
        .agg(
            F.collect_list(
                F.struct("twin_doc", "twin_start", phrase.alias("phrase"))
            ).alias("phrases")
        )
    )


def _clean_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build an automaton from a shard's dictionary-encoded phrases and remove duplicate matches from its documents."""
    phrases = shard["phrases"].flatten()
    vocabulary, sequences = dictionary_encode_words(
        pa.concat_arrays([shard["text"], phrases.field("phrase")])
    )
    encoded_docs = sequences[: shard.num_rows]
    encoded_phrases = sequences[shard.num_rows :]
    source_positions = zip(
        phrases.field("twin_doc").to_pylist(), phrases.field("twin_start").to_pylist()
    )

    # add_word overwrites duplicate keys, so insert in descending order to keep the earliest occurrence.
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for source_position, word_ids in sorted(
        zip(source_positions, encoded_phrases),
        key=lambda phrase: phrase[0],
        reverse=True,
    ):
        automaton.add_word(tuple(word_ids.tolist()), (source_position, len(word_ids)))
    automaton.make_automaton()

    removed_spans, retained_word_ids = [], []
    for doc_id, word_ids in zip(shard["doc_id"].to_pylist(), encoded_docs):
        is_removed = np.zeros(len(word_ids), bool)
        if encoded_phrases and len(word_ids):
            for last_index, (source_position, n_words) in automaton.iter(
                tuple(word_ids.tolist())
            ):
                start = last_index + 1 - n_words
                if source_position < (doc_id, start):
                    is_removed[start : last_index + 1] = True
        removed_spans.append(mask_to_spans(is_removed))
        retained_word_ids.append(word_ids[~is_removed])

    offsets = np.cumsum([0, *map(len, retained_word_ids)], dtype=np.int32)
    retained_words = pa.ListArray.from_arrays(
        offsets, vocabulary.take(np.concatenate(retained_word_ids))
    )
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"],
            "n_words": pa.array(map(len, encoded_docs), pa.int64()),
            "removed": pa.array(removed_spans, SPANS_TYPE),
            "text": pc.binary_join(retained_words, pa.scalar(" ", vocabulary.type)),
        }
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then start offset in the original input, and may overlap. Returns
    ``doc_id``, ``n_words``, ``removed`` (spans of word positions) and ``text`` (the remaining words joined by
    single spaces).

    Null text is treated as empty, and texts shorter than ``min_words`` keep all their words. Among longer identical
    texts, only the first retains any words. Input texts are never truncated. IDs are handled by
    ``deduplicate_by_doc_id``, other columns are ignored, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    with early_shuffle_cleanup(docs.sparkSession):
        phrases = find_repeated_phrases(texts, min_words)

    def clean_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_clean_shard, text_slices(batch, _SHARD_BYTES))

    return texts.join(phrases, "doc_id", "left").mapInArrow(
        clean_partition,
        "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of words in duplicate passages of 20+ words, and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), min_words=20
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )

"""Identify languages with error-correcting output codes.

Each language has a codeword, and each codeword bit has a binary naive Bayes classifier over hashed byte
n-grams that separates the languages with a 1 from those with a 0 (Dietterich and Bakiri, 1995). A text is assigned
the language whose codeword is nearest to the classifiers' margins, so the other bits can correct a wrong one.
Decoding uses exponential loss, weighted by each classifier's accuracy on each language (Escalera,
Pujol and Radeva, 2010). A text that is almost as close to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import ensure_checkpoint_dir, repartition_if_small

UNDETERMINED = "und"

# These two limits cap the weights, which the driver builds and broadcasts, at 64 MB for any number of languages.
_MAX_CODE_BITS = 255
_BUCKET_BITS = 16
# Languages per training batch, which caps the n-gram counts held by a task or the driver at 32 MB.
_LANGUAGES_AT_ONCE = 64

# Maps each n-gram length in bytes to an odd hash multiplier.
_NGRAM_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA6B, 4: 0xC2B2AE35}
_BLOCK_BYTES = 1 << 14
# Translation table that lowercases ASCII letters and replaces all other ASCII with spaces.
_FOLDED_BYTES = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters else 32 for byte in range(256)
).lower()

# Longer training texts are not truncated, but are down-weighted to count as a text of this many bytes.
_FULL_WEIGHT_BYTES = 1_000
# Margins are scaled to this size for a typical text. The neutral n-gram pseudo-count shrinks short texts towards 0.
_TYPICAL_MARGIN = 2.0
_NEUTRAL_NGRAMS = 10


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for up to five languages, else a Hadamard code.

    If that would exceed ``_MAX_CODE_BITS``, use random codewords, which still differ in about half their bits.
    """
    if n_languages > _MAX_CODE_BITS + 1:
        return np.random.default_rng(0).choice(
            [-1.0, 1.0], (n_languages, _MAX_CODE_BITS)
        )
    if n_languages <= 5:
        splits = [
            (1, *signs)
            for signs in product((1, -1), repeat=max(n_languages - 1, 0))
            if -1 in signs
        ]
        return np.array(splits, float).reshape(len(splits), n_languages).T
    bits = np.arange(1, 1 << (n_languages - 1).bit_length())
    return 1.0 - 2.0 * (np.bitwise_count(np.arange(n_languages)[:, None] & bits) % 2)


def _iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def _ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in a text, in blocks of bounded size."""
    padded = b" " + b" ".join(text.translate(_FOLDED_BYTES).split()) + b"   "
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    for start in range(0, len(four_grams), _BLOCK_BYTES):
        block = four_grams[start : start + _BLOCK_BYTES].copy()
        hashes = [
            (block & (256**length - 1)) * multiplier
            for length, multiplier in _NGRAM_MULTIPLIERS.items()
        ]
        yield np.concatenate(hashes) >> (32 - _BUCKET_BITS)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the smoothed mean n-gram weight per text and classifier. A positive margin predicts a 1 bit."""
    margins = np.zeros((len(texts), weights.shape[1]))
    for margin, text in zip(margins, _iter_utf8_bytes(texts)):
        n_ngrams = _NEUTRAL_NGRAMS
        for buckets in _ngram_buckets(text):
            margin += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
            n_ngrams += len(buckets)
        margin /= n_ngrams
    return margins


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Each array has one column per code bit. ``weights`` has one row per bucket, and the others one per language.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest-loss language per row of margins, and its relative loss gap to the runner-up (0 to 1)."""
        if len(self.languages) < 2:
            language, score = (
                (self.languages[0], 1.0) if self.languages else (UNDETERMINED, 0.0)
            )
            return np.full(len(margins), language, object), np.full(len(margins), score)
        pos_weights = self.reliability * (self.codewords > 0)
        neg_weights = self.reliability * (self.codewords < 0)
        losses = (
            np.exp(-margins.clip(-30, 30)) @ pos_weights.T
            + np.exp(margins.clip(-30, 30)) @ neg_weights.T
        )
        best_loss, second_best_loss = np.partition(losses, 1, axis=1)[:, :2].T
        return (
            np.array(self.languages, object)[losses.argmin(axis=1)],
            1 - best_loss / second_best_loss,
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted n-gram counts per language. Integer counts keep the sums order-independent."""
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in batches:
        for language, text in zip(
            batch["language"].to_pylist(), _iter_utf8_bytes(batch["text"])
        ):
            weight = 2**31 // max(len(text), _FULL_WEIGHT_BYTES)
            for buckets in _ngram_buckets(text):
                np.add.at(counts[language], buckets, weight)
    for language, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch(
            {
                "language": np.full(len(nonzero), language),
                "bucket": nonzero,
                "n": row[nonzero],
            }
        )


def _fit_classifiers(sample: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Fit each bit's log odds per bucket, shifted and scaled so that its two classes have opposite typical margins."""
    is_positive = codewords > 0
    pos_freq_sums = np.zeros((codewords.shape[1], 2**_BUCKET_BITS))
    total_freqs = np.zeros(2**_BUCKET_BITS)
    for start in range(0, len(codewords), _LANGUAGES_AT_ONCE):
        labels = is_positive[start : start + _LANGUAGES_AT_ONCE]
        counts = (
            sample.filter(F.col("language").between(start, start + len(labels) - 1))
            .mapInArrow(_count_ngrams, "language long, bucket long, n long")
            .groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        freqs = np.zeros((len(labels), 2**_BUCKET_BITS))
        freqs[counts["language"].to_numpy() - start, counts["bucket"].to_numpy()] = (
            counts["n"].to_numpy()
        )
        freqs /= freqs.sum(axis=1, keepdims=True).clip(min=1)
        pos_freq_sums += labels.T @ freqs
        total_freqs += freqs.sum(axis=0)

    smoothing = 0.1 / 2**_BUCKET_BITS
    weights = np.zeros((2**_BUCKET_BITS, codewords.shape[1]), np.float32)
    for bit, n_pos in enumerate(is_positive.sum(axis=0)):
        pos_probs = pos_freq_sums[bit] / n_pos
        neg_probs = (total_freqs - pos_freq_sums[bit]) / (len(codewords) - n_pos)
        log_odds = np.log((pos_probs + smoothing) / (neg_probs + smoothing))
        pos_mean = pos_probs @ log_odds
        neg_mean = neg_probs @ log_odds
        weights[:, bit] = (
            _TYPICAL_MARGIN
            * (2 * log_odds - pos_mean - neg_mean)
            / max(pos_mean - neg_mean, 1e-9)
        )
    return weights


def train_language_model(
    labelled_docs: DataFrame, rows_per_language: int = 10_000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using a hash sample of about ``rows_per_language`` texts per language.

    Rows with a null language or no letters are skipped, and texts are deduplicated within each language. Empty
    input gives a model with no languages.
    """
    spark = labelled_docs.sparkSession
    ensure_checkpoint_dir(spark)
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    lang_stats = valid_docs.groupBy("lang").agg(F.count("*"), F.min(sample_key))
    rates = {
        lang: max(rows_per_language / n_rows, min_key)
        for lang, n_rows, min_key in sorted(lang_stats.collect())
    }
    languages = list(rates)
    codewords = build_codewords(len(rates))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((2**_BUCKET_BITS, 0), np.float32), codewords
        )

    sample = (
        valid_docs.withColumn(
            "language",
            (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int"),
        )
        .filter(sample_key <= F.get(F.lit(list(rates.values())), "language"))
        .select("language", "text")
        .distinct()
        .checkpoint()
    )
    weights = _fit_classifiers(sample, codewords)
    weights_bc = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("array<double>")
    def predict_margins(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_compute_margins(texts, weights_bc.value)), pa.list_(pa.float64())
        )

    prediction_counts = (
        sample.select(
            "language", F.posexplode(predict_margins("text")).alias("bit", "margin")
        )
        .groupBy("language", "bit")
        .agg(F.count_if(F.col("margin") > 0), F.count("*"))
    )
    accuracy = np.zeros_like(codewords)
    for language, bit, n_pos, n_texts in prediction_counts.collect():
        n_correct = n_pos if codewords[language, bit] > 0 else n_texts - n_pos
        accuracy[language, bit] = (n_correct + 1) / (n_texts + 2)
    return LanguageModel(
        languages, codewords, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def predict_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag for scores below ``min_score``.

    Reads only ``text``, without truncation, and does not shuffle. A text that is null or has no letters, or any
    text if the model has no languages, gets ``und`` with score 0. Ties go to the first language in code point
    order, with score 0. All rows are kept, including duplicates. Existing columns with these names are replaced.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        languages, scores = model_bc.value.decode(
            _compute_margins(texts, model_bc.value.weights)
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        columns = [
            pc.if_else(has_letter, pa.array(languages, pa.string()), UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    prediction = identify(F.col("text").cast("string"))
    return docs.withColumns(
        {
            "lang_pred": prediction["lang_pred"],
            "score": prediction["score"],
            "ambiguous": prediction["score"] < min_score,
        }
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` quarter of the documents from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        "text",
        "lang",
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out"),
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return predict_languages(repartition_if_small(docs, "doc_id"), model).drop(
        "text", "lang"
    )

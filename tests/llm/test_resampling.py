"""Tests for importance resampling towards a target corpus. The target corpora are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chunkmill.llm.resampling import (
    HashedNgramFeatures,
    documents_like_benchmark,
    sample_by_importance,
    resample,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_document,
    make_documents_df,
    make_text,
    with_edge_case_ids,
)
from tests.tables import assert_rows_equal, collect_rows


def extract_words(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams_to_buckets(text, features):
    words = extract_words(text)
    lengths = range(features.min_words, features.max_words + 1)
    ngrams = (
        " ".join(words[start : start + n])
        for n in lengths
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % features.n_buckets for ngram in ngrams]


def reference_resampling(rows, targets, features, percent, seed):
    raw_counts = Counter(
        bucket
        for row in rows
        for bucket in hash_ngrams_to_buckets(row["text"], features)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams_to_buckets(text, features)
    )
    n_raw = raw_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * n_raw / ((n + 1) * n_target)
        for bucket, n in raw_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    scored = []
    for row in rows:
        doc_log_ratios = [
            log_ratios[bucket]
            for bucket in hash_ngrams_to_buckets(row["text"], features)
        ]
        weight = sum(doc_log_ratios) // max(len(doc_log_ratios), 1)
        seeded_hash = int(
            hashlib.sha256(f"{seed}:{row['doc_id']}".encode()).hexdigest()[:8], 16
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((seeded_hash + 0.5) / 2**32))
        )
        sizes = {
            "n_words": len(extract_words(row["text"])),
            "n_features": len(doc_log_ratios),
        }
        scored.append(
            {
                "doc_id": row["doc_id"],
                **sizes,
                "weight": weight,
                "score": score,
                "rank": None,
            }
        )
    eligible = sorted(
        (row for row in scored if row["n_words"] >= 20),
        key=lambda row: (-row["score"], row["doc_id"]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row["rank"] = rank
    return scored


@given(
    st.lists(st.none() | st.text("aB1 _\x00ÿÉ😀", max_size=12), min_size=1),
    st.integers(1, 3),
    st.integers(0, 2),
)
def test_ngrams_do_not_cross_document_boundaries(texts, min_words, extra_words):
    features = HashedNgramFeatures(min_words, min_words + extra_words, 1 << 20)
    extracted = features.find(pa.array(texts, pa.string()))
    assert list(extracted.n_words) == [len(extract_words(text)) for text in texts]
    for row_index, text in enumerate(texts):
        assert list(
            extracted.buckets[extracted.rows == row_index]
        ) == hash_ngrams_to_buckets(text, features)


@pytest.mark.parametrize(
    "targets", [[make_text(0, 300, "abc"), None, "A b", "A b"], []]
)
def test_sampling_matches_reference_on_edge_case_rows(spark, targets):
    texts = [make_text(n, 15 + n % 10, "abc" if n % 3 else "xyz") for n in range(200)]
    texts += [
        None,
        "",
        "?!",
        "İK É",
        texts[7],
        texts[7],
        make_text("long", 400_000, "abcd"),
    ]
    rows = [make_document(n - 5, text) for n, text in enumerate(texts)]
    features = HashedNgramFeatures(1, 2, 997)
    target_df = spark.createDataFrame([(text,) for text in targets], "text string")
    scores_df = sample_by_importance(
        make_documents_df(spark, with_edge_case_ids(rows)),
        target_df,
        percent=35,
        features=features,
        seed=7,
    )
    assert_rows_equal(scores_df, reference_resampling(rows, targets, features, 35, 7))


def test_resampling_favours_target_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            make_document(n, make_text(n, 50, "abc" if n % 4 == 0 else "xyz"))
            for n in range(400)
        ],
    )
    target_df = spark.createDataFrame([(make_text(-1, 50_000, "abc"),)], "text string")
    sampled_rows = collect_rows(
        resample(
            docs_df,
            sample_by_importance(
                docs_df, target_df, features=HashedNgramFeatures(1, 1)
            ),
        )
    )
    assert (
        len(sampled_rows) == 40
        and sum(row["doc_id"] % 4 == 0 for row in sampled_rows) >= 28
    )
    assert set(CLASHING_COLUMNS) <= set(sampled_rows[0])


def test_sample_report_matches_reference(spark, sample_dir):
    docs, benchmark_items = (
        collect_rows(spark.read.parquet(f"{sample_dir}/{name}.parquet"))
        for name in ("documents", "benchmark")
    )
    expected = reference_resampling(
        docs,
        [item["text"] for item in benchmark_items],
        HashedNgramFeatures(1, 1, 10_000),
        10,
        2024,
    )
    assert_rows_equal(
        documents_like_benchmark(spark, sample_dir).select(*expected[0]), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            sample_by_importance(
                make_documents_df(spark, []),
                make_documents_df(spark, [make_document(0, "target")]),
            )
        )
        == []
    )

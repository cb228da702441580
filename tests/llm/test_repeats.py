"""Tests for passage and byte-level substring deduplication, checked against a brute-force sliding-window scan."""

import hashlib
import random
from itertools import groupby

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chunkmill.cluster import join_skewed
from chunkmill.llm.repeats import iter_anchored_runs
from chunkmill.llm.substring_dedup import (
    SUBSTRING_DEDUP_SQL,
    remove_repeated_passages,
    repeated_passages,
)
from chunkmill.llm.suffix_dedup import remove_repeated_bytes, repeated_bytes
from tests.llm.corpora import (
    make_document,
    write_documents,
    make_documents_df,
    make_text,
    with_edge_case_ids,
    words_of,
)
from tests.tables import assert_rows_equal, collect_rows


def make_corpus_with_repeats():
    rng = random.Random(0)
    passage = make_text("passage", 60)
    long_text = make_text("long", 30_000)
    texts = [
        *(
            f"{make_text(n, n % 30)} {passage}\n{make_text(-n, n % 23)}"
            for n in range(120)
        ),
        *(
            " ".join(passage.split()[n : n + length])
            for n in (0, 7)
            for length in (19, 20, 21)
        ),
        *(f"<{passage[n : n + length]}>" for n in (0, 11) for length in (99, 100, 101)),
        *(" ".join(rng.choices("ab", weights=[9, 1], k=300)) for _ in range(6)),
        *[
            None,
            "",
            " \n",
            "short",
            "short",
            "a " * 500,
            "é" * 80,
            "ê" + "é" * 80,
            passage.replace(" ", "\t \n"),
        ],
        *[long_text, long_text.replace(" ab", " ba"), make_text("twice", 25) * 2],
    ]
    ids = rng.sample(range(-50, 1000), len(texts) - 1)
    return [make_document(doc_id, text) for doc_id, text in zip([2**62, *ids], texts)]


def reference_span_dedup(rows, tokenize, window_size):
    """Yield each document's ID, symbol count, removed spans and retained symbols."""
    seen = set()
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        symbols = tokenize(row["text"] or "")
        is_removed = [False] * len(symbols)
        for start in range(len(symbols) - window_size + 1):
            if (window := tuple(symbols[start : start + window_size])) in seen:
                is_removed[start : start + window_size] = [True] * window_size
            seen.add(window)
        runs = [
            list(run)
            for removed, run in groupby(range(len(symbols)), is_removed.__getitem__)
            if removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield row["doc_id"], len(symbols), spans, [
            symbol for symbol, removed in zip(symbols, is_removed) if not removed
        ]


@pytest.fixture(
    params=["10000", "7"], ids=["whole anchors", "anchors cut across batches"]
)
def batch_size(request, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)


@given(st.lists(st.integers(0, 2), max_size=200), st.integers(1, 30))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    symbols, window_size
):
    anchor_by_window, seen_starts = {}, []
    for block in iter_anchored_runs(np.array(symbols, np.uint8), window_size):
        for run_start, n_windows, anchor, _ in zip(*block):
            starts = range(run_start, run_start + n_windows)
            windows = {tuple(symbols[start : start + window_size]) for start in starts}
            assert len(windows) == n_windows
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            seen_starts += starts
    assert seen_starts == list(range(len(symbols) - window_size + 1))


def test_repeated_passages_match_reference(spark, tmp_path, batch_size):
    rows = make_corpus_with_repeats()
    expected = [
        {
            "doc_id": doc_id,
            "n_words": n_words,
            "n_removed": n_words - len(retained_words),
            "kept_sha256": hashlib.sha256(
                " ".join(retained_words).encode()
            ).hexdigest(),
        }
        for doc_id, n_words, _, retained_words in reference_span_dedup(
            rows, words_of, 20
        )
    ]
    assert_rows_equal(
        repeated_passages(
            spark, write_documents(spark, tmp_path, with_edge_case_ids(rows))
        ),
        expected,
    )


def test_repeated_bytes_match_reference(spark, tmp_path, batch_size):
    rows = make_corpus_with_repeats()
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": n_bytes,
            "n_removed": n_bytes - len(retained_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(bytes(retained_bytes)).hexdigest(),
        }
        for doc_id, n_bytes, spans, retained_bytes in reference_span_dedup(
            rows, str.encode, 100
        )
    ]
    assert_rows_equal(
        repeated_bytes(
            spark, write_documents(spark, tmp_path, with_edge_case_ids(rows))
        ),
        expected,
    )


def test_passage_dedup_matches_reference_without_broadcasts(spark, no_broadcasts):
    rows = make_corpus_with_repeats()[100:-3]
    expected = [
        {
            "doc_id": doc_id,
            "n_words": n_words,
            "removed": spans,
            "text": " ".join(retained_words),
        }
        for doc_id, n_words, spans, retained_words in reference_span_dedup(
            rows, words_of, 7
        )
    ]
    assert_rows_equal(
        remove_repeated_passages(make_documents_df(spark, rows), min_words=7), expected
    )


@pytest.mark.parametrize("screen", [True, False])
def test_byte_dedup_matches_reference_with_and_without_prefilter(spark, screen):
    rows = make_corpus_with_repeats()[100:-3]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": n_bytes,
            "removed": spans,
            "kept": bytes(retained_bytes),
        }
        for doc_id, n_bytes, spans, retained_bytes in reference_span_dedup(
            rows, str.encode, 131
        )
    ]
    assert_rows_equal(
        remove_repeated_bytes(
            make_documents_df(spark, rows), min_bytes=131, screen=screen
        ),
        expected,
    )


@pytest.mark.parametrize(
    "sampled_share", [0.0, 1.0], ids=["no anchor salted", "hot anchors salted"]
)
def test_keeps_only_first_occurrence_of_passage_shared_by_all_documents(
    spark, configure, monkeypatch, sampled_share
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("chunkmill.llm.repeats._SAMPLED_SHARE", sampled_share)
    passage = make_text("passage", 12)
    rows = [
        make_document(n, f"{passage} {make_text(n, 2)}" if n % 50 == 9 else passage)
        for n in range(200)
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_words": n_words,
            "removed": spans,
            "text": " ".join(retained_words),
        }
        for doc_id, n_words, spans, retained_words in reference_span_dedup(
            rows, words_of, 4
        )
    ]
    assert_rows_equal(
        remove_repeated_passages(make_documents_df(spark, rows[::-1]), min_words=4),
        expected,
    )


def test_source_text_is_fetched_once_regardless_of_excerpt_count(spark, monkeypatch):
    rng = random.Random(0)
    source_words = make_text("book", 3_000).split()
    block_sizes = []
    excerpts = (
        source_words[start : start + rng.randint(20, 600)]
        for start in rng.sample(range(2_900), 300)
    )
    rows = [
        make_document(n, " ".join(words))
        for n, words in enumerate([source_words, *excerpts])
    ]

    def record_sizes_and_join(requests_df, blocks_df, keys):
        block_sizes.extend(
            len(row.block_text.split())
            for row in blocks_df.filter("twin_doc = 0").collect()
        )
        return join_skewed(requests_df, blocks_df, keys)

    monkeypatch.setattr(
        "chunkmill.llm.substring_dedup.join_skewed", record_sizes_and_join
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_words": n_words,
            "removed": spans,
            "text": " ".join(retained_words),
        }
        for doc_id, n_words, spans, retained_words in reference_span_dedup(
            rows, words_of, 20
        )
    ]
    assert_rows_equal(
        remove_repeated_passages(make_documents_df(spark, rows)), expected
    )
    assert max(block_sizes) < 300 and sum(block_sizes) < 1.1 * len(source_words)


def test_sample_report_matches_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_rows_equal(
        repeated_passages(spark, sample_dir),
        connection.sql(SUBSTRING_DEDUP_SQL).df().to_dict("records"),
    )


@pytest.mark.parametrize("job", [repeated_passages, repeated_bytes])
def test_empty_input_returns_empty_report(spark, tmp_path, job):
    assert collect_rows(job(spark, write_documents(spark, tmp_path, []))) == []

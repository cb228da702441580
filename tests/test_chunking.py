"""Tests for token windows, the chunk byte limit and chunk IDs."""

import os

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chunkmill.operators import chunking
from chunkmill.operators.chunking import (
    BpeTokenizer,
    ChunkRule,
    WordTokenizer,
    split_into_chunks,
)
from tests import plain
from tests.tables import EDGE_CASE_TEXTS, assert_rows_equal, get_query_plan, make_text


def cut(spark, texts, rule, tokenizer=WordTokenizer()):
    documents = spark.createDataFrame(
        pa.table({"n": range(len(texts)), "content": texts})
    )
    chunks = split_into_chunks(documents, F.col("n"), rule, tokenizer)
    return chunks.select("id", "n_tokens", "content")


@pytest.mark.parametrize(
    "job",
    [
        chunking.tokenize_documents,
        chunking.chunk_documents,
        chunking.chunk_with_overlap,
        chunking.split_oversize_chunks,
        chunking.chunk_web_pages,
        chunking.chunk_ids,
        chunking.drop_short_chunks,
        chunking.dropped_content,
        chunking.compare_chunk_sizes,
    ],
)
def test_edge_case_rows(check_on_odd_rows, job):
    check_on_odd_rows(job)


def test_word_over_byte_limit_is_reported(spark, check_on_odd_rows, output_dir):
    check_on_odd_rows(chunking.chunk_by_words, output_dir=output_dir)
    assert [
        row.n_bytes
        for row in spark.read.parquet(f"{output_dir}/oversize_tokens").collect()
    ] == [36_001]


def test_short_windows_are_dropped_and_ids_include_token_offset(spark):
    chunks = cut(spark, [make_text(n) for n in (0, 49, 50, 561, 562)], ChunkRule())
    assert dict(chunks.drop("content").collect()) == {
        "doc_2_0": 50,
        "doc_3_0": 512,
        "doc_4_0": 512,
        "doc_4_512": 50,
    }


def test_fully_overlapped_last_window_is_kept(spark):
    chunks = cut(spark, [make_text(512)], ChunkRule(overlap=64))
    assert dict(chunks.drop("content").collect()) == {"doc_0_0": 512, "doc_0_448": 64}


@pytest.mark.parametrize(
    "cap, expected",
    [(20, {"": 5}), (19, {"_a": 2, "_b": 3}), (8, {"_a": 2, "_b_a": 1, "_b_b": 2})],
)
def test_oversize_chunks_are_halved_recursively(spark, cap, expected):
    chunks = cut(
        spark, ["aaaa bbb ccc ddd eee"], ChunkRule(min_tokens=1, max_bytes=cap)
    ).collect()
    assert {
        chunk.id.removeprefix("doc_0_0"): chunk.n_tokens for chunk in chunks
    } == expected


@pytest.mark.parametrize(
    "tokenizer, split",
    [(BpeTokenizer(), plain.byte_pairs), (WordTokenizer(), plain.words)],
)
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text("ab é漢🙂\n\xa0'", min_size=5, max_size=80), min_size=20, max_size=40
    ),
    step=st.integers(1, 20),
    overlap=st.integers(0, 5),
    minimum=st.integers(1, 3),
    cap=st.integers(1, 30),
)
def test_chunking_matches_python_reference(
    spark, tokenizer, split, texts, step, overlap, minimum, cap
):
    documents = [{"n": n, "content": text} for n, text in enumerate(texts)]
    expected = plain.chunks(
        documents,
        "n",
        split,
        size=step + overlap,
        overlap=overlap,
        minimum=minimum,
        cap=cap,
    )
    chunks = cut(
        spark, texts, ChunkRule(step + overlap, overlap, minimum, cap), tokenizer
    )
    assert_rows_equal(
        chunks, [plain.select_fields(chunk, chunks.columns) for chunk in expected]
    )


def test_long_document_is_chunked_without_truncation(spark):
    text = "le petit chat éclairé  mange\n" * 100_000
    chunks = cut(spark, [text], ChunkRule(), BpeTokenizer())
    expected = plain.chunks([{"n": 0, "content": text}], "n")
    assert_rows_equal(
        chunks, [plain.select_fields(chunk, chunks.columns) for chunk in expected]
    )


@pytest.mark.parametrize("size, overlap", [(0, 0), (64, 64), (64, 65), (64, -1)])
def test_invalid_size_or_overlap_is_rejected(size, overlap):
    with pytest.raises(ValueError, match="overlap"):
        ChunkRule(size, overlap)


def test_bpe_matches_huggingface_tokenizer():
    hf_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    hf_tokenizer.encode_special_tokens = True
    for text in EDGE_CASE_TEXTS:
        assert (
            BpeTokenizer().encode(text).tolist()
            == hf_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_tokenization_is_independent_of_text_length():
    whitespace_runs = "".join(
        f"a{space * n}"
        for space in (" ", "\n", " \xa0")
        for n in (1, 2, 255, 256, 257, 258, 512, 513)
    )
    text = ("a\u088fb \u0c5c's x\u088f's " + whitespace_runs) * 70
    assert len(text) > 500_000
    assert BpeTokenizer().encode(text).tolist() == plain.vocabulary().encode_ordinary(
        text
    )


def test_unregistered_vocabulary_name_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(LookupError, match="TOKENIZER_DIR"):
        BpeTokenizer("unknown").encode("a")


def test_long_whitespace_run_round_trips():
    text = f"a{' ' * 1_200_000}b"
    assert plain.vocabulary().decode(BpeTokenizer().encode(text).tolist()) == text


def test_vocabulary_loads_from_tiktoken_registry(monkeypatch):
    # Stub the vocabulary with single bytes and one merge to avoid a download.
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256}
    stub_encoding = {
        "pat_str": r"\S+|\s+",
        "mergeable_ranks": ranks,
        "special_tokens": {"<>": 257},
    }
    monkeypatch.setattr(
        tiktoken.registry, "ENCODING_CONSTRUCTORS", {"tiny": lambda: stub_encoding}
    )
    assert list(BpeTokenizer("tiny").encode("abc<>")) == [256, *b"c<>"]


def test_vocabulary_loads_from_file():
    file_tokenizer = BpeTokenizer(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken",
        plain.SPLIT_PATTERN,
    )
    text = "Les actionnaires de la société"
    assert list(file_tokenizer.encode(text)) == list(
        BpeTokenizer("byte_bpe_multi_50k").encode(text)
    )
    assert list(file_tokenizer.encode(text)) != list(BpeTokenizer().encode(text))


@pytest.mark.parametrize(
    "job",
    [chunking.chunk_documents, chunking.dropped_content, chunking.compare_chunk_sizes],
)
def test_each_text_is_cleaned_and_encoded_once(spark, odd_dir, job):
    plan = get_query_plan(job(spark, odd_dir))
    assert (plan.count("(?i:script"), plan.count("ArrowEvalPython")) == (1, 1)

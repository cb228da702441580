"""Tests for cross-tokenizer alignment, checked against the token byte ranges from whole-text encoding."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from chunkmill.llm import alignment
from chunkmill.llm.alignment import align_tokens, aligned_documents, map_vocabularies
from tests.llm.corpora import (
    make_document,
    write_documents,
    make_documents_df,
    make_text,
    with_edge_case_ids,
)
from tests.tables import assert_rows_equal, collect_rows

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECES = [
    *" \n\r\t\xa0\x85 　\x1c\x00▁'é漢😀1.",
    "  ",
    " the",
    "ing",
    "'s",
    "<|endoftext|>",
    "</s>",
]
TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  two  spaces  ",
    "bar▁here",
    "<s> <|endoftext|>",
    "日本語 и 😀",
    "x" * 3_000,
]


@cache
def whole_text_tokenizers():
    tokenizer_a = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILES[0]}"
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILES[1]}"
    )


def get_token_ranges(text):
    """Return each tokenizer's token IDs and end byte offsets, or empty lists if the text does not round-trip.

    Byte-level tokens have one character per byte, so their string length is their byte length.
    """
    tokenizer_a, tokenizer_b = whole_text_tokenizers()
    if not text or tokenizer_b.decode(tokenizer_b.encode(text)) != text:
        return ([], []), ([], [])
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    b_lengths = (
        (
            1
            if tokenizer_b.is_byte(token)
            else len(tokenizer_b.id_to_piece(token).replace("▁", " ").encode())
        )
        for token in b_ids
    )
    return (a_encoding.ids, list(accumulate(map(len, a_encoding.tokens)))), (
        b_ids,
        list(accumulate(b_lengths)),
    )


def reference_alignment(doc_id, text):
    (a_ids, a_ends), (b_ids, b_ends) = get_token_ranges(text)
    byte_to_token = (
        np.repeat(range(len(ends)), np.diff([0, *ends])).tolist()
        for ends in (a_ends, b_ends)
    )
    overlaps = sorted(set(zip(*byte_to_token, strict=True)))
    links = [(i, j) for i, j in overlaps if a_ends[i] == b_ends[j]]
    columns = {"a_ids": a_ids, "b_ids": b_ids}
    for name, pairs in (("overlap", overlaps), ("link", links)):
        columns |= {
            f"{name}_a": [i for i, _ in pairs],
            f"{name}_b": [j for _, j in pairs],
        }
    return {"doc_id": doc_id, **columns}


def reference_alignment_report(rows):
    aligned = [reference_alignment(row["doc_id"], row["text"]) for row in rows]
    linked_pairs = [
        [
            (row["a_ids"][i], row["b_ids"][j])
            for i, j in zip(row["link_a"], row["link_b"])
        ]
        for row in aligned
    ]
    counts = Counter(pair for pairs in linked_pairs for pair in pairs)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for row, pairs in zip(aligned, linked_pairs):
        groups_by_side = (
            [
                ",".join(map(str, row[f"{side}_ids"][i + 1 : j + 1]))
                for i, j in pairwise([-1, *row[f"link_{side}"]])
            ]
            for side in "ab"
        )
        groups = ";".join(map("|".join, zip(*groups_by_side)))
        yield {
            "doc_id": row["doc_id"],
            "n_a": len(row["a_ids"]),
            "n_b": len(row["b_ids"]),
            "n_groups": len(groups.split(";")) if groups else 0,
            "n_links": len(pairs),
            "n_best": sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            "count_sum": sum(counts[pair] for pair in pairs),
            "groups_sha256": groups and hashlib.sha256(groups.encode()).hexdigest(),
        }


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(PIECES), max_size=10).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    encodings = alignment._Encoder(*TOKENIZER_FILES)(pa.array(texts, pa.string()))
    aligned = alignment._align(pa.array(range(len(texts))), *encodings)
    assert aligned.to_pylist() == [
        reference_alignment(*id_and_text) for id_and_text in enumerate(texts)
    ]


def test_aligns_and_reports_edge_case_rows(spark, tmp_path):
    texts = [
        make_text(0, 30),
        make_text(0, 30),
        *TEXTS,
        make_text("long", 250_000, "aeinst"),
    ]
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    expected = [reference_alignment(n, text) for n, text in enumerate(texts)]
    assert_rows_equal(
        align_tokens(make_documents_df(spark, with_edge_case_ids(rows))), expected
    )
    assert [row["doc_id"] for row in expected if not row["a_ids"]] == [2, 3, 7]
    assert_rows_equal(
        aligned_documents(
            spark, write_documents(spark, tmp_path, with_edge_case_ids(rows))
        ),
        reference_alignment_report(rows),
    )


def test_sample_report_matches_reference(spark, sample_dir):
    rows = collect_rows(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert_rows_equal(
        aligned_documents(spark, sample_dir), reference_alignment_report(rows)
    )


@pytest.mark.parametrize(
    "texts", [[*TEXTS, *(make_text(n, 200, "aeinst") for n in range(20))], [None]]
)
def test_maps_each_token_to_most_frequently_linked_token(spark, texts):
    link_counts = defaultdict(Counter)
    for row in (reference_alignment(*id_and_text) for id_and_text in enumerate(texts)):
        for i, j in zip(row["link_a"], row["link_b"]):
            link_counts[row["b_ids"][j]][row["a_ids"][i]] += 1
    expected = []
    for b_id, counts in link_counts.items():
        a_id = max(sorted(counts), key=counts.get)
        expected.append(
            {
                "b_id": b_id,
                "a_id": a_id,
                "n_links": counts.total(),
                "share": counts[a_id] / counts.total(),
            }
        )
    docs_df = make_documents_df(
        spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )
    assert_rows_equal(map_vocabularies(align_tokens(docs_df)), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        alignment._Encoder("word_bpe_49k.json")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, tmp_path, texts):
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    assert_rows_equal(
        aligned_documents(spark, write_documents(spark, tmp_path, rows)),
        reference_alignment_report(rows),
    )

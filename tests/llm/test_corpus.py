"""Tests for deduplication by document ID and word splitting."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from chunkmill.llm.corpus import (
    hashed_words,
    dictionary_encode_words,
    deduplicate_by_doc_id,
    text_slices,
)
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    with_edge_case_ids,
    words_of,
)
from tests.tables import assert_rows_equal, get_query_plan, collect_rows

TEXTS = st.lists(
    st.none() | st.text("ab\x00 \t\n\x0b\x0c\r\x1c\x85\xa0é😀", max_size=12), max_size=6
)


def test_drops_null_and_duplicate_doc_ids(spark):
    rows = [make_document(1, "a"), make_document(2, "b"), make_document(3, None)]
    assert_rows_equal(
        deduplicate_by_doc_id(make_documents_df(spark, with_edge_case_ids(rows))),
        collect_rows(make_documents_df(spark, rows)),
    )


def test_logs_warning_with_dropped_row_counts(spark, caplog):
    ids = [None, None, 1, 1, 1, 2, 2, 3]
    assert (
        deduplicate_by_doc_id(
            make_documents_df(spark, [make_document(doc_id, "a") for doc_id in ids])
        ).count()
        == 3
    )
    assert (
        "2 rows without a doc_id and 3 rows that repeat one are left out"
        in caplog.messages
    )


def test_skips_shuffle_when_doc_ids_are_unique(spark, caplog):
    assert "Exchange" not in get_query_plan(
        deduplicate_by_doc_id(
            make_documents_df(spark, [make_document(1, "a"), make_document(2, "a")])
        )
    )
    assert "left out" not in caplog.text


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    sliced = pa.array(["left out", *texts, "this too"], pa.string()).slice(
        1, len(texts)
    )
    vocabulary, documents = dictionary_encode_words(sliced)
    assert [vocabulary.take(word_ids).to_pylist() for word_ids in documents] == [
        words_of(text) for text in texts
    ]
    assert len(
        {int(word_hash) for hashes in hashed_words(sliced) for word_hash in hashes}
    ) == len({word for text in texts for word in words_of(text)})


@given(TEXTS, st.integers(1, 30))
def test_slices_contain_each_row_exactly_once(texts, n_bytes):
    slices = text_slices(
        pa.record_batch({"text": pa.array(texts, pa.string())}), n_bytes
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts

"""Tests for line deduplication against a history stored as sorted runs."""

import os
import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chunkmill.llm import line_dedup
from chunkmill.llm.line_dedup import (
    LineHistory,
    drop_repeated_lines,
    drop_seen_lines,
    repeated_lines,
    deduplicate_stream_lines,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_document,
    write_documents,
    make_documents_df,
    make_text,
    with_edge_case_ids,
)
from tests.tables import assert_rows_equal, get_query_plan, collect_rows

LINES = [
    *(
        "Share this page",
        " \tSHARE this page\r",
        "share  this page",
        "\xa0share this page",
        "",
        " ",
        "nine char",
    ),
    *(
        "ten chars.",
        "ÉCOLE DU SOIR",
        "École du soir",
        "école du soir",
        "😀" * 9,
        "😀" * 10,
        "Kelvin scale",
    ),
    "kelvin scale",
]


def reference_line_dedup(rows):
    """Yield the expected result for each document. ``rows`` must be in processing order."""
    first_doc_by_line = {}
    for row in rows:
        lines, dropped = (row["text"] or "").split("\n"), []
        for position, line in enumerate(lines):
            key = line.strip(" \t\n\v\f\r").translate(
                str.maketrans(ascii_uppercase, ascii_lowercase)
            )
            if (
                len(key) >= 10
                and first_doc_by_line.setdefault(key, row["doc_id"]) != row["doc_id"]
            ):
                dropped.append(position)
        text = "\n".join(
            lines[position]
            for position in sorted(set(range(len(lines))) - set(dropped))
        )
        yield {
            "doc_id": row["doc_id"],
            "n_lines": len(lines),
            "dropped": dropped,
            "text": text,
        }


def make_corpus():
    rng = random.Random(0)
    pool = [*LINES, *(make_text(n, 4) for n in range(150))]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(80)]
    texts += [
        None,
        "",
        "\n",
        "\n".join(LINES),
        texts[5],
        "\n".join(pool * 300),
        "one line " * 100_000,
    ]
    return [make_document(3 * n - 20, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("n_batches", [1, 5])
def test_matches_reference_for_any_batch_count(spark, request, n_batches):
    if n_batches == 1:
        request.getfixturevalue("no_broadcasts")
    rows = make_corpus()
    deduplicated_df = drop_repeated_lines(
        make_documents_df(spark, with_edge_case_ids(rows)), n_batches=n_batches
    )
    assert_rows_equal(deduplicated_df, reference_line_dedup(rows))


def test_history_persists_compacts_by_level_and_replays_idempotently(spark, output_dir):
    rows = make_corpus()[:70][::-1]
    batches = [
        sorted(rows[start : start + 10], key=lambda row: row["doc_id"])
        for start in range(0, 70, 10)
    ]
    expected = list(reference_line_dedup(row for batch in batches for row in batch))
    for batch_id in [*range(7), 1]:
        history = LineHistory(
            spark, output_dir, n_buckets=2 + batch_id, runs_per_level=2
        )
        deduplicated_df = drop_seen_lines(
            make_documents_df(spark, batches[batch_id]), history, batch_id
        )
        assert_rows_equal(deduplicated_df, expected[10 * batch_id : 10 * batch_id + 10])
    assert history.live_runs() == [(0, 3, 2, 2), (4, 5, 1, 2), (6, 6, 0, 2)]
    assert not spark.catalog.listTables()


def make_hashes_df(spark, start, stop):
    return (
        spark.range(start, stop)
        .select(F.col("id").cast("string").cast("binary"), "id")
        .toDF("line_hash", "doc_id")
    )


@pytest.mark.parametrize("runs_are_small", [True, False])
def test_merge_join_does_not_shuffle_or_sort_runs(
    spark, request, output_dir, configure, runs_are_small
):
    if not runs_are_small:
        request.getfixturevalue("no_broadcasts")
    history = LineHistory(spark, output_dir, n_buckets=4)
    for batch_id in range(2):
        history.add(batch_id, make_hashes_df(spark, 50 * batch_id, 50 * batch_id + 80))
    configure(line_dedup._BUCKET_ORDERING_SETTING, "true")
    unseen_df = history.unseen(make_hashes_df(spark, 0, 140))
    plan = get_query_plan(unseen_df)
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Bucketed: true"),
        plan.count("Sort ["),
    ) == (2, 2, 1)
    assert not re.search("Exchange.*FileScan", plan[plan.index("Range") :], re.DOTALL)
    assert plan.rindex("Exchange") < plan.rindex("partial_min")
    assert sorted(row.doc_id for row in unseen_df.collect()) == list(range(130, 140))


def test_compacted_runs_get_more_buckets_and_need_no_shuffle_or_sort(
    spark, output_dir, configure, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_BUCKET", 30)
    history = LineHistory(
        spark, os.path.relpath(output_dir), n_buckets=2, runs_per_level=2
    )
    for batch_id in range(5):
        new_lines_df = history.add(
            batch_id, make_hashes_df(spark, 0, 50 * batch_id + 50)
        )
        assert sorted(row.doc_id for row in new_lines_df.collect()) == list(
            range(50 * batch_id, 50 * batch_id + 50)
        )

    history = LineHistory(spark, output_dir, n_buckets=99, runs_per_level=2)
    assert (history.n_buckets, history.live_runs()) == (2, [(0, 3, 2, 8), (4, 4, 0, 2)])
    unused_dirs = {Path(folder).parent.name for folder in history.unused_folders()}
    assert set(os.listdir(output_dir)) - unused_dirs == {
        run.name for run in history.live_runs()
    }

    configure(line_dedup._BUCKET_ORDERING_SETTING, "true")
    plan = get_query_plan(history.unseen(make_hashes_df(spark, 0, 260)))
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Bucketed: true"),
        plan.count("Sort ["),
    ) == (2, 2, 2)
    assert not re.search("Exchange.*FileScan", plan[plan.index("Range") :], re.DOTALL)


def test_failed_batch_is_not_committed_and_out_of_order_batch_is_rejected(
    spark, output_dir
):
    history = LineHistory(spark, output_dir, n_buckets=2)
    with pytest.raises(PySparkException):
        history.add(
            5,
            make_hashes_df(spark, 0, 9).where(
                F.assert_true(F.col("doc_id") < 8).isNull()
            ),
        )
    assert history.add(5, make_hashes_df(spark, 0, 9)).count() == 9
    with pytest.raises(ValueError, match="does not come after"):
        history.add(4, make_hashes_df(spark, 0, 9))


def test_rejects_batch_replay_with_different_lines(spark, output_dir):
    history = LineHistory(spark, output_dir, n_buckets=2)
    history.add(0, make_hashes_df(spark, 0, 9))
    for lines_df in (
        make_hashes_df(spark, 0, 10),
        make_hashes_df(spark, 1, 9),
        make_hashes_df(spark, 0, 9).withColumn("doc_id", F.lit(0)),
    ):
        with pytest.raises(ValueError, match="recorded with other lines"):
            history.add(0, lines_df)
    assert history.add(0, make_hashes_df(spark, 0, 9)).count() == 9


def test_stream_processes_each_document_exactly_once_across_restarts(
    spark, tmp_path, output_dir, monkeypatch
):
    rows = make_corpus()[:40]
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def append_and_deduplicate(new_rows):
        if new_rows:
            make_documents_df(spark, with_edge_case_ids(new_rows)).coalesce(
                1
            ).write.parquet(str(input_dir), mode="append")
        return deduplicate_stream_lines(
            spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(str(input_dir)),
            output_dir,
            2,
        )

    assert collect_rows(append_and_deduplicate([])) == []
    append_and_deduplicate(rows[20:])
    # Simulate two failures: after the micro-batch is added to the history, and after its output is also written.
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="ZeroDivisionError"
    ):
        patch.setattr(line_dedup, "_without_repeats", lambda *_: 1 / 0)
        append_and_deduplicate(rows[:20])
    append_and_deduplicate([])
    for commit in Path(output_dir, "checkpoint", "commits").glob("*1*"):
        commit.unlink()
    assert_rows_equal(
        append_and_deduplicate([]), reference_line_dedup(rows[20:] + rows[:20])
    )


def test_sample_report_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    report_df = repeated_lines(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(report_df))
    expected = connection.sql(line_dedup.LINE_DEDUP_SQL).fetchall()
    assert sorted(map(tuple, report_df.collect())) == sorted(expected)
    assert any(n_dropped for _, _, n_dropped, _ in expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(repeated_lines(spark, write_documents(spark, tmp_path, []))) == []
    )

"""Tests for index loading, failure handling, backups and delivery to an external receiver."""

from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chunkmill.operators import delivery, indexing
from chunkmill.schema import INDEX
from chunkmill.sources.keyed_table import KeyedTable
from tests import plain
from tests.tables import add_rows, assert_rows_equal, get_query_plan, collect_rows

UNRELIABLE_DELIVERY = delivery.DryRunReceiver(unreliable=True), delivery.NO_SLEEP_RETRY


@pytest.mark.parametrize(
    "job",
    [
        indexing.create_or_reset_index,
        indexing.validate_uploads,
        indexing.preview_upsert,
        indexing.index_completeness,
        delivery.assign_batches,
        delivery.resume_delivery,
    ],
)
def test_edge_case_rows(check_on_odd_rows, job):
    check_on_odd_rows(job)


def test_upsert_is_idempotent_and_logs_each_rejection_once(
    spark, check_on_odd_rows, odd, output_dir
):
    for _ in range(2):
        check_on_odd_rows(indexing.upsert_index, output_dir=output_dir)
    failures = (
        spark.read.parquet(f"{output_dir}/failure_log")
        .select("upload_id", "verdict")
        .collect()
    )
    assert sorted(failures) == [
        (r["upload_id"], r["verdict"])
        for r in odd.validate_uploads()
        if r["verdict"] != "ok"
    ]
    assert KeyedTable(spark, f"{output_dir}/index", "id string").schema == INDEX


def test_preview_upsert_compares_values_and_null_positions(spark, tmp_path):
    stored = [
        {"embedding": [0.0] * 1536},
        {"filename": "x"},
        {"content": ""},
        {"filename": "a", "content": "bc"},
    ]
    uploaded = [
        {"embedding": [-0.0] * 1536},
        {"content": "x"},
        {},
        {"filename": "ab", "content": "c"},
    ]
    data_dir = add_rows(
        tmp_path,
        index_chunks=[row | {"id": str(n)} for n, row in enumerate(stored)],
        chunk_uploads=[
            row | {"id": str(n), "upload_id": n} for n, row in enumerate(uploaded)
        ],
    )
    effects = [
        row.effect
        for row in indexing.preview_upsert(spark, data_dir).orderBy("id").collect()
    ]
    assert effects == ["same", "changed", "changed", "changed"]


def test_restores_index_from_backup(spark, check_on_odd_rows, odd, output_dir):
    check_on_odd_rows(indexing.rebuild_index_with_backup, output_dir=output_dir)
    restored = sorted(
        collect_rows(indexing.restore_index(spark, output_dir)),
        key=lambda row: row["id"],
    )
    assert repr(restored) == repr(odd.index)


def test_restore_raises_when_backup_is_missing(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        indexing.restore_index(spark, output_dir)


def test_reset_creates_missing_index_without_affecting_others(spark, output_dir):
    other_index, index = (
        KeyedTable(spark, f"{output_dir}/{name}", INDEX) for name in ("news-2", "news")
    )
    other_index.replace(spark.range(3).select(F.col("id").cast("string")))
    indexing.reset_index(index, recreate=False)
    assert (index.exists(), index.read().count(), other_index.read().count()) == (
        True,
        0,
        3,
    )


def test_require_valid_raises_on_invalid_chunk(spark, odd_dir):
    with pytest.raises(PySparkException, match="refuses chunk doc_1_0: wrong_width"):
        indexing.require_valid(
            spark.read.parquet(f"{odd_dir}/index_chunks.parquet")
        ).collect()


@pytest.fixture
def queue(tmp_path):
    uploads = [
        {"upload_id": 3 * n, "id": f"doc_{n}_0" if n % 100 else None}
        for n in range(1001)
    ]
    return add_rows(tmp_path, chunk_uploads=uploads[::-1] + uploads[:7])


def test_delivery_records_attempts_and_backoff_and_isolates_failed_batches(
    spark, queue, output_dir
):
    statuses = delivery.deliver_batches(spark, queue, output_dir)
    status_counts = statuses.groupBy("batch_no", "attempts", "status").count().collect()
    assert sorted(status_counts) == [
        (0, 6, "delivered", 495),
        (0, 6, "rejected", 5),
        (1, 6, "failed", 500),
        (2, 1, "rejected", 1),
    ]
    for row in statuses.collect():
        min_wait_seconds = 5 * (2 ** (row.attempts - 1) - 1)
        assert min_wait_seconds <= row.waited_seconds <= 1.5 * min_wait_seconds
    assert spark.read.parquet(f"{output_dir}/failure_log").count() == 506


def test_resume_resends_only_failed_batches_once(spark, queue, output_dir, tmp_path):
    call_log = tmp_path / "calls"

    def receiver(batch_no, chunks):
        with call_log.open("a") as log_file:
            print(batch_no, chunks.num_rows, *chunks.column_names, file=log_file)
        return chunks["id"].is_valid().to_pylist()

    delivery.deliver_batches(spark, queue, output_dir, *UNRELIABLE_DELIVERY)
    for _ in range(2):
        statuses = delivery.resume_delivery(spark, queue, output_dir, receiver)
        assert_rows_equal(statuses, plain.ExpectedResults(queue).resume_delivery())
    assert call_log.read_text().split() == ["1", "500", *INDEX.names, "upload_id"]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_assign_batches_by_range_matches_assign_batches(
    spark, request, sample_dir, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    uploads = spark.read.parquet(f"{sample_dir}/chunk_uploads.parquet").select(
        "upload_id", "id"
    )
    expected_df = delivery.assign_batches(spark, sample_dir, batch_size=7).drop("slot")
    assert_rows_equal(
        delivery.assign_batches_by_range(uploads.union(uploads), batch_size=7),
        collect_rows(expected_df),
    )
    assert (
        collect_rows(
            delivery.assign_batches_by_range(
                uploads.filter(F.col("upload_id").isNull())
            )
        )
        == []
    )


def test_delivery_shuffles_rows_once(spark, sample_dir):
    batched_df = delivery.assign_batches_by_range(
        spark.read.parquet(f"{sample_dir}/chunk_uploads.parquet")
    )
    assert (
        get_query_plan(
            delivery.send_batches(batched_df, *UNRELIABLE_DELIVERY, ["upload_id"])
        ).count("Exchange")
        == 1
    )


def test_dry_run_and_real_delivery_do_not_share_statuses(spark, queue, output_dir):
    delivery.resume_delivery(spark, queue, output_dir)
    real_statuses = collect_rows(
        delivery.resume_delivery(spark, queue, output_dir, *UNRELIABLE_DELIVERY)
    )
    assert sum(row["status"] == "failed" for row in real_statuses) == 500
    for dry_run_job in (delivery.resume_delivery, delivery.deliver_batches):
        with pytest.raises(ValueError, match="records a real delivery"):
            dry_run_job(spark, queue, output_dir)
    stored_df = KeyedTable(spark, f"{output_dir}/statuses", "batch string").read()
    assert_rows_equal(stored_df.select(*real_statuses[0]), real_statuses)


def test_hosted_index_omits_null_fields_and_returns_status_per_row():
    service = Mock(
        return_value={
            "value": [{"key": "b", "status": False}, {"key": "a", "status": True}]
        }
    )
    assert delivery.HostedIndex(service)(
        0, pa.table({"id": ["a", "b"], "content": ["x", None]})
    ) == [True, False]
    service.assert_called_once_with(
        {"value": [{"id": "a", "content": "x"}, {"id": "b"}]}
    )

"""End-to-end tests for delivery to an external receiver. The endpoint is fake and no network calls are made."""

import json
import shutil
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from chunkmill.operators.chunking import BpeTokenizer, WordTokenizer
from chunkmill.operators.delivery import (
    NO_SLEEP_RETRY,
    Delivery,
    Outbox,
    deliver_batches,
)
from chunkmill.operators.embedding import EmbeddingConfig, HashingEmbedder
from chunkmill.operators.indexing import LoadRejectedError
from chunkmill.operators.vector_store import VectorStore
from chunkmill.plans import outside_index
from chunkmill.plans.settings import Settings, run
from chunkmill.remote import NO_QUOTA, Quota, UnfinishedWorkError
from chunkmill.schema import INDEX, get_embedding_dimensions
from chunkmill.sources.snapshots import read_snapshot
from tests.tables import add_rows, assert_rows_equal, make_text, write_files


@dataclass(frozen=True)
class RecordingReceiver:
    """Fake receiver that logs each new index's dimensions and each batch's rows. Raises on ``failing`` batches."""

    journal: Path
    failing: tuple = ()

    @property
    def target(self):
        return str(self.journal)

    def recreate_index(self, schema):
        self.note(get_embedding_dimensions(schema))

    def __call__(self, batch_no, chunks):
        if batch_no in self.failing:
            raise ConnectionError("made-up outage")
        self.note(chunks.to_pylist())
        return [True] * chunks.num_rows

    def note(self, entry):
        with self.journal.open("ab", buffering=0) as log_file:
            log_file.write(json.dumps(entry).encode() + b"\n")

    def entries(self):
        return (
            [json.loads(line) for line in self.journal.read_text().splitlines()]
            if self.journal.exists()
            else []
        )

    def sent_ids(self):
        return sorted(
            row["id"]
            for entry in self.entries()
            if isinstance(entry, list)
            for row in entry
        )


@dataclass(frozen=True)
class RecordingEmbedder:
    """Fake paid embedder that logs each text's first word and partition id. Raises on texts with a ``failing`` word."""

    journal: RecordingReceiver
    model: str = "made-up"
    failing: tuple = ()
    quota: Quota = NO_QUOTA
    dimensions: int = 4

    def __call__(self, texts):
        if any(word in text for text in texts for word in self.failing):
            raise ConnectionError("made-up outage")
        self.journal.note(
            [
                {"id": text.split()[0], "task": TaskContext.get().partitionId()}
                for text in texts
            ]
        )
        return HashingEmbedder(4)(texts)


def test_dry_run_ingest_writes_snapshot_and_logs_failures(
    spark, odd_dir, odd, output_dir
):
    expected = odd.ingest_corpus_to_receiver(batch_size=3)
    assert_rows_equal(
        outside_index.ingest_corpus_to_receiver(
            spark, odd_dir, output_dir=output_dir, batch_size=3
        ),
        expected,
    )
    snapshot_df = read_snapshot(spark, f"{output_dir}/rehearsal/snapshot", "json")
    assert snapshot_df.dropna(subset="embedding").count() == len(expected)
    failures = spark.read.parquet(f"{output_dir}/rehearsal/failure_log").collect()
    assert failures and {row.id for row in failures} == {
        row["id"] for row in expected if row["status"] == "failed"
    }


def test_snapshots_are_batched_per_file_with_or_without_streaming(spark, odd_dir, odd):
    for streaming in (True, False):
        statuses = outside_index.stream_snapshots_to_receiver(
            spark, odd_dir, batch_size=2, streaming=streaming
        )
        assert_rows_equal(statuses, odd.stream_snapshots_to_receiver(batch_size=2))


def test_stream_recreates_index_once_and_sends_each_file_once_with_version(
    spark, tmp_path, output_dir
):
    receiver = RecordingReceiver(tmp_path / "journal")
    for files in (
        {"a.json": '[{"id": "x", "content": "old"}]'},
        {"b.jsonl": '{"id": "x", "content": "new"}'},
        {},
    ):
        write_files(tmp_path / "saved", files)
        outside_index.stream_snapshots_to_receiver(
            spark, str(tmp_path), "saved", output_dir
        )
        statuses = outside_index.stream_snapshots_to_receiver(
            spark, str(tmp_path), "saved", output_dir, receiver
        )

    assert sorted(statuses.select("path", "is_current").collect()) == [
        ("a.json", False),
        ("b.jsonl", True),
    ]
    dimensions, (old_row,), (new_row,) = receiver.entries()
    assert (dimensions, list(new_row)) == (
        1536,
        [*INDEX.names, "modified_micros", "path", "record_no"],
    )
    assert old_row["modified_micros"] < new_row["modified_micros"]


def test_all_modes_deliver_to_receiver(spark, tmp_path, output_dir):
    input_dir = write_files(
        tmp_path / "in", {f"{n}.txt": make_text(60, f"word{n}") for n in range(3)}
    )
    config = {
        "INPUT_PATH": input_dir,
        "OUTPUT_PATH": output_dir,
        "BATCH_UPLOAD": "2",
        "EMBEDDING_DIMENSIONS": "4",
    }
    for run_no, flags in enumerate(
        [["EMBED_BEFORE_UPLOAD"], ["UPLOAD_ONLY"], ["UPLOAD_ONLY", "UPLOAD_STREAMING"]]
    ):
        mode = dict.fromkeys(flags, "true")
        receiver = RecordingReceiver(tmp_path / f"journal {run_no}")
        statuses = run(
            spark, replace(Settings.from_text(config | mode), receiver=receiver)
        )
        assert [row.status for row in statuses.collect()] == ["delivered"] * 3

        dimensions, *batches = receiver.entries()
        assert dimensions == 4 and {
            len(row["embedding"]) for batch in batches for row in batch
        } == {4}
        assert sorted([row["id"] for row in batch] for batch in batches) == [
            ["doc_0_0", "doc_1_0"],
            ["doc_2_0"],
        ]


def test_recreate_index_requires_receiver_recreate_url():
    config = {
        "INPUT_PATH": "in",
        "OUTPUT_PATH": "out",
        "RECEIVER_URL": "https://search.example/upload",
    }
    with pytest.raises(ValueError, match="RECEIVER_RECREATE_URL"):
        Settings.from_text(config)
    assert (
        Settings.from_text(config | {"RECREATE_INDEX": "false"}).receiver.service.url
        == config["RECEIVER_URL"]
    )


def test_ingest_resumes_after_outages_without_repeating_work(
    spark, tmp_path, output_dir
):
    input_dir = write_files(
        tmp_path / "in", {f"{n}.txt": make_text(60, f"w{n % 5}") for n in range(7)}
    )
    embed_log = RecordingReceiver(tmp_path / "paid")
    delivery_log = RecordingReceiver(tmp_path / "sent")
    ids = [f"doc_{n}_0" for n in range(7)]
    words = [f"w{n}" for n in range(5)]

    def run_ingest(failing_words=(), receiver=delivery_log, model="made-up"):
        embedding = EmbeddingConfig(
            RecordingEmbedder(embed_log, model, failing_words), 2, NO_SLEEP_RETRY
        )
        delivery = Delivery(receiver, batch_size=3, retry=NO_SLEEP_RETRY)
        return outside_index.finish_ingest(
            spark, input_dir, output_dir, embedding, delivery, WordTokenizer()
        )

    with pytest.raises(UnfinishedWorkError, match="2 texts"):
        run_ingest(failing_words=("w2",))
    assert (embed_log.sent_ids(), delivery_log.entries()) == (["w0", "w1", "w4"], [])
    assert (
        sorted(
            row.id
            for row in spark.read.parquet(f"{output_dir}/vectors/failure_log").collect()
        )
        == ids[2:4]
    )

    with pytest.raises(UnfinishedWorkError, match="3 rows"):
        run_ingest(receiver=replace(delivery_log, failing=(1,)))
    assert (
        sorted(
            row.id for row in spark.read.parquet(f"{output_dir}/failure_log").collect()
        )
        == ids[3:6]
    )
    for _ in range(2):
        run_numbers = (
            run_ingest().orderBy("id").select("embedded_in", "run_no").collect()
        )
        assert run_numbers == [(1, 1), (1, 1), (2, 1), (2, 2), (1, 2), (1, 2), (1, 1)]
        assert (
            embed_log.sent_ids(),
            delivery_log.sent_ids(),
            delivery_log.entries().count(4),
        ) == (words, ids, 1)
    assert spark.read.parquet(f"{output_dir}/failure_log").isEmpty()

    other_receiver = RecordingReceiver(tmp_path / "other")
    run_ingest(receiver=other_receiver)
    assert (embed_log.sent_ids(), other_receiver.sent_ids()) == (words, ids)
    run_ingest(receiver=other_receiver, model="another")
    assert (embed_log.sent_ids(), other_receiver.sent_ids()) == (
        sorted(words * 2),
        sorted(ids * 2),
    )


def test_ingest_resumes_from_last_completed_slice_after_crash(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(outside_index, "CALLS_PER_CORE_AND_SLICE", 2)
    input_dir = write_files(
        tmp_path / "in", {f"{n}.txt": make_text(60) for n in range(9)}
    )
    receiver = RecordingReceiver(tmp_path / "sent")
    original_send = Outbox.send
    ingest_args = (
        input_dir,
        output_dir,
        EmbeddingConfig(HashingEmbedder(4)),
        Delivery(receiver, batch_size=2, quota=Quota(1)),
        WordTokenizer(),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Outbox,
            "send",
            lambda outbox, df, step: (
                original_send(outbox, df, step) if step < 8 else 1 / 0
            ),
        )
        outside_index.finish_ingest(spark, *ingest_args)
    assert len(receiver.sent_ids()) == 4
    assert outside_index.finish_ingest(spark, *ingest_args).count() == 9
    assert (receiver.sent_ids(), receiver.entries().count(4)) == (
        [f"doc_{n}_0" for n in range(9)],
        1,
    )


def test_vector_store_persists_completed_slices_and_aborts_on_outage(
    spark, tmp_path, output_dir
):
    embed_log = RecordingReceiver(tmp_path / "paid")
    chunks = spark.createDataFrame(
        [(f"{n:02}", f"w{n:02}" if n else None) for n in range(20)], ["id", "content"]
    )

    def add_embeddings(*failing_words):
        embedding = EmbeddingConfig(
            RecordingEmbedder(embed_log, failing=failing_words, quota=Quota(2)),
            2,
            NO_SLEEP_RETRY,
        )
        return VectorStore(spark, output_dir, embedding, calls_per_slice=3).add_to(
            chunks
        )

    with pytest.raises(UnfinishedWorkError, match="14 texts"):
        add_embeddings("w06", "w08", "w10")
    assert embed_log.sent_ids() == [f"w{n:02}" for n in range(1, 6)]
    vectors = dict(add_embeddings().select("content", "embedding").collect())
    assert vectors == {
        text: list(HashingEmbedder(4)([text or ""])[0]) for _, text in chunks.collect()
    }
    assert embed_log.sent_ids() == [f"w{n:02}" for n in range(1, 20)]
    assert {row["task"] for call in embed_log.entries() for row in call} <= {0, 1}


@pytest.mark.parametrize("streaming", [True, False])
def test_rerun_resends_only_failed_snapshot_batches(
    spark, tmp_path, output_dir, streaming
):
    files = {
        f"{name}.jsonl": "".join(f'{{"id": "{name}{n}"}}\n' for n in range(3))
        for name in "ab"
    }
    write_files(tmp_path / "saved", files)
    delivery_log = RecordingReceiver(tmp_path / "sent")
    options = {
        "output_dir": output_dir,
        "batch_size": 2,
        "retry": NO_SLEEP_RETRY,
        "streaming": streaming,
    }
    for receiver, n_delivered in (
        (replace(delivery_log, failing=(0,)), 2),
        (delivery_log, 6),
        (delivery_log, 6),
    ):
        statuses = outside_index.stream_snapshots_to_receiver(
            spark, tmp_path, "saved", receiver=receiver, **options
        )
        assert (
            statuses.filter("is_current").count()
            == len(delivery_log.sent_ids())
            == n_delivered
        )
    assert delivery_log.entries().count(1536) == 1


def test_stream_skips_no_files_after_checkpoint_loss(spark, tmp_path, output_dir):
    delivery = Delivery(RecordingReceiver(tmp_path / "sent"))
    for name in "ab":
        snapshot_dir = write_files(
            tmp_path / "saved", {f"{name}.jsonl": f'{{"id": "{name}"}}'}
        )
        statuses = outside_index.deliver_snapshots(
            spark, snapshot_dir, None, delivery, output_dir, streaming=True
        )
        shutil.rmtree(f"{output_dir}/checkpoint")
    assert statuses.count() == 2 and delivery.receiver.sent_ids() == ["a", "a", "b"]


def test_second_receiver_is_rejected_when_streaming_and_fully_loaded_in_batch_mode(
    spark, tmp_path, output_dir
):
    snapshot_dir = write_files(tmp_path / "saved", {"a.jsonl": '{"id": "a"}'})
    first, second = (
        Delivery(RecordingReceiver(tmp_path / name)) for name in ("first", "second")
    )
    for streaming in (True, False):
        outside_index.deliver_snapshots(
            spark, snapshot_dir, None, first, f"{output_dir}/{streaming}", streaming
        )
    with pytest.raises(ValueError, match="use another folder"):
        outside_index.deliver_snapshots(
            spark, snapshot_dir, None, second, f"{output_dir}/True", streaming=True
        )
    outside_index.deliver_snapshots(
        spark, snapshot_dir, None, second, f"{output_dir}/False", streaming=False
    )
    assert second.receiver.sent_ids() == ["a"]
    with pytest.raises(ValueError, match="must name its target"):
        outside_index.deliver_snapshots(
            spark, snapshot_dir, None, Delivery(print), output_dir, streaming=True
        )


def test_corrupt_snapshots_do_not_recreate_receiver_index(spark, tmp_path, output_dir):
    snapshot_dir = write_files(tmp_path / "saved", {"a.json": '[{"id": "cut'})
    delivery = Delivery(RecordingReceiver(tmp_path / "sent"))
    with pytest.raises(LoadRejectedError):
        outside_index.deliver_snapshots(
            spark, snapshot_dir, None, delivery, output_dir, streaming=False
        )
    assert outside_index.deliver_snapshots(
        spark, snapshot_dir, None, delivery, output_dir, streaming=True
    ).isEmpty()
    assert delivery.receiver.entries() == []


def test_quota_limits_number_of_tasks_calling_receiver(spark, tmp_path):
    task_log = RecordingReceiver(tmp_path / "tasks")

    def receiver(batch_no, chunks):
        task_log.note(TaskContext.get().partitionId())
        return [True] * chunks.num_rows

    data_dir = add_rows(
        tmp_path, chunk_uploads=[{"upload_id": n, "id": "a"} for n in range(40)]
    )
    deliver_batches(
        spark, data_dir, receiver=receiver, batch_size=1, quota=Quota(n_tasks=2)
    )
    assert len(task_log.entries()) == 40 and set(task_log.entries()) == {0, 1}


def test_missing_vocabulary_fails_fast(spark, tmp_path, output_dir):
    delivery = Delivery(RecordingReceiver(tmp_path / "sent"))
    with pytest.raises(LookupError, match="vocabulary absent"):
        outside_index.finish_ingest(
            spark,
            str(tmp_path),
            output_dir,
            EmbeddingConfig(),
            delivery,
            BpeTokenizer("absent"),
        )
    assert not list(tmp_path.iterdir())


def test_embeddings_are_sent_from_vector_store_without_intermediate_copy(
    spark, tmp_path, output_dir, monkeypatch
):
    input_dir = write_files(
        tmp_path / "in", {f"{n}.txt": make_text(60, f"w{n}") for n in range(2)}
    )
    embed_log = RecordingReceiver(tmp_path / "paid")
    receiver = RecordingReceiver(tmp_path / "sent")
    df_class = type(spark.range(0))
    original_new_folder = outside_index.new_folder
    checkpoints = []
    labels = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    monkeypatch.setattr(
        outside_index,
        "new_folder",
        lambda *args: labels.append(args[1]) or original_new_folder(*args),
    )
    outside_index.finish_ingest(
        spark,
        input_dir,
        output_dir,
        EmbeddingConfig(RecordingEmbedder(embed_log)),
        Delivery(receiver),
        WordTokenizer(),
    )

    assert "embedded" not in labels
    assert all(
        df.dropna(subset="embedding").isEmpty()
        for df in checkpoints
        if "embedding" in df.columns
    )
    _, batch = receiver.entries()
    expected = HashingEmbedder(4)([row["content"] for row in batch]).astype("float32")
    assert len(batch) == 2 and [row["embedding"] for row in batch] == expected.tolist()

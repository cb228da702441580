"""Send chunks to an external receiver in batches and record the outcome of every row.

Batches are sent in parallel and Spark may retry a task, so they can arrive more than once and out of order. Each
row therefore carries a version, such as its ``upload_id``, and a receiver must keep the highest version per id.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chunkmill.cluster import checkpoint_and_measure, new_folder, add_row_numbers
from chunkmill.remote import (
    NO_QUOTA,
    Endpoint,
    Quota,
    RetryPolicy,
    Service,
    UnfinishedWorkError,
)
from chunkmill.schema import (
    CHUNK_UPLOADS_SCHEMA,
    EMBEDDING_DIMENSIONS,
    INDEX,
    MAX_CONTENT_BYTES,
    UPLOAD_BATCH_SIZE,
    get_embedding_dimensions,
)
from chunkmill.sources.keyed_table import KeyedTable

OUTCOME_SCHEMA = "attempts int, status string, waited_seconds double, error string"
NO_SLEEP_RETRY = RetryPolicy(sleep=lambda seconds: None)


class Receiver(Protocol):
    """An external index that accepts batches. A plain function is enough for delivering the upload queue.

    Jobs that track delivery state also need ``target``, a unique identifier for the receiver, such as its URL.
    """

    target: str

    def __call__(self, batch_no: int, chunks: pa.Table) -> Sequence[bool]:
        """Receive a batch's index fields and version columns, and return whether each row was accepted."""

    def recreate_index(self, schema: StructType) -> None:
        """Replace the index with an empty one that has the given schema."""


@dataclass(frozen=True)
class HostedIndex:
    """A receiver that sends ``{value: [record]}`` to a service and expects ``{value: [{key, status}]}``.

    To recreate the index, it sends ``{fields: [{name, type, attributes}]}`` to ``recreating_service``.
    """

    service: Service
    recreating_service: Service | None = None
    name: str | None = None

    @property
    def target(self) -> str | None:
        return self.name or (
            self.service.url if isinstance(self.service, Endpoint) else None
        )

    def __call__(self, batch_no: int, chunks: pa.Table) -> list[bool]:
        records = [
            {name: value for name, value in row.items() if value is not None}
            for row in chunks.to_pylist()
        ]
        accepted_ids = {
            result["key"]
            for result in self.service({"value": records})["value"]
            if result["status"]
        }
        return [record.get("id") in accepted_ids for record in records]

    def recreate_index(self, schema: StructType) -> None:
        if self.recreating_service is None:
            raise ValueError(
                "this receiver was given no service that recreates its index"
            )
        fields = [
            {
                "name": field.name,
                "type": field.dataType.simpleString(),
                **field.metadata,
            }
            for field in schema
        ]
        self.recreating_service({"fields": fields})


@dataclass
class DryRunReceiver:
    """A receiver for dry runs that validates rows against the index's constraints without storing them.

    If ``unreliable``, each batch first fails a varying number of times, and one in seven exhausts its retries.
    """

    unreliable: bool = False
    dimensions: int = EMBEDDING_DIMENSIONS
    _batch: pa.Table | None = None
    _n_calls: int = 0
    target = "rehearsal"

    def __call__(self, batch_no: int, chunks: pa.Table) -> list[bool]:
        self._batch, self._n_calls = chunks, (
            self._n_calls + 1 if chunks is self._batch else 1
        )
        if self.unreliable and self._n_calls <= (batch_no + 5) % 7:
            raise ConnectionError(
                f"call {self._n_calls} for batch {batch_no} did not get through"
            )
        rows = zip(
            chunks["id"].to_pylist(),
            chunks["content"].to_pylist(),
            chunks["embedding"].to_numpy(),
        )
        return [
            bool(key)
            and len((content or "").encode()) <= MAX_CONTENT_BYTES
            and (
                vector is None
                or (len(vector) == self.dimensions and bool(np.isfinite(vector).all()))
            )
            for key, content, vector in rows
        ]

    def recreate_index(self, schema: StructType) -> None:
        self.dimensions = get_embedding_dimensions(schema)


@dataclass(frozen=True)
class Delivery:
    """Delivery settings: the receiver, index schema and request limits, and whether to recreate the index first."""

    receiver: Receiver
    schema: StructType = field(default_factory=lambda: INDEX)
    recreate: bool = True
    batch_size: int = UPLOAD_BATCH_SIZE
    retry: RetryPolicy = RetryPolicy()
    quota: Quota = NO_QUOTA

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"the batch size must be positive, not {self.batch_size}")

    @property
    def target(self) -> str:
        if not (target := getattr(self.receiver, "target", None)):
            raise ValueError(
                "the receiver must name its target, or what was sent to another could pass for its own"
            )
        return target


def in_batches(uploads: DataFrame, batch_size: int = UPLOAD_BATCH_SIZE) -> DataFrame:
    """Deduplicate uploads and assign ``batch_no`` and ``slot`` by ascending ``upload_id``. Only ids are sorted."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, not {batch_size}")
    numbered = add_row_numbers(
        uploads.select("upload_id").distinct().orderBy("upload_id"), "place"
    )
    assignments = numbered.select(
        "upload_id",
        F.floor(F.col("place") / batch_size).alias("batch_no"),
        (F.col("place") % batch_size).cast("int").alias("slot"),
    )
    return uploads.dropDuplicates(["upload_id"]).join(assignments, "upload_id")


def assign_batches_by_range(
    uploads: DataFrame, batch_size: int = UPLOAD_BATCH_SIZE
) -> DataFrame:
    """Deduplicate uploads and assign the same ``batch_no`` as ``in_batches``, for rows too large to shuffle twice.

    Each row's batch is found by binary search over the batches' first ids, so rows are shuffled only once, by batch,
    and deduplicated there. If those ids are too many to broadcast, this falls back to a sort-merge join.
    """
    uploads = uploads.filter(F.col("upload_id").isNotNull())
    assignments = in_batches(uploads.select("upload_id"), batch_size)
    first_ids, _, fits_broadcast = checkpoint_and_measure(
        assignments.filter(F.col("slot") == 0).select("upload_id")
    )
    if not fits_broadcast:
        return uploads.dropDuplicates(["upload_id"]).join(
            assignments.drop("slot").hint("merge"), "upload_id"
        )
    lower_bounds = uploads.sparkSession.sparkContext.broadcast(
        np.sort(first_ids.toArrow()["upload_id"].to_numpy())
    )

    @F.arrow_udf("long")
    def find_batch_no(upload_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(lower_bounds.value, upload_ids.to_numpy(), side="right") - 1
        )

    batched = uploads.withColumn("batch_no", find_batch_no("upload_id"))
    return batched.repartition("batch_no").dropDuplicates(["batch_no", "upload_id"])


def send_batches(
    queued: DataFrame,
    receiver: Receiver,
    retry: RetryPolicy,
    version: Sequence[str],
    within: Sequence[str] = (),
    fields: Sequence[str] = tuple(INDEX.names),
    quota: Quota = NO_QUOTA,
) -> DataFrame:
    """Return each row's outcome (``OUTCOME_SCHEMA``). Every action sends the batches, so write once and read back.

    Rows are grouped into batches by the ``within`` columns and ``batch_no``, sorted by ``version`` and sent from
    tasks. Undelivered rows keep their index ``fields`` in a ``chunk`` struct, so they can be inspected or resent
    without the queue. ``id`` and all other columns pass through.
    """
    passthrough_cols = ["id", *(name for name in queued.columns if name not in fields)]
    output_fields = [
        *queued.select(*passthrough_cols).schema,
        StructField("chunk", queued.select(*fields).schema),
    ]
    schema = StructType(
        [*output_fields, *StructType.fromDDL(OUTCOME_SCHEMA)]
    ).toNullable()

    def send_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([(name, "ascending") for name in version])
        chunks = batch.select([*fields, *version])
        n_rows = batch.num_rows

        def call_receiver() -> np.ndarray:
            with quota.request():
                return np.asarray(
                    receiver(batch["batch_no"][0].as_py(), chunks), bool
                ).reshape(n_rows)

        outcome = retry.attempt(call_receiver)
        failed = outcome.error is not None
        accepted = np.zeros(n_rows, bool) if failed else outcome.value
        return pa.table(
            {name: batch[name] for name in passthrough_cols}
            | {
                "chunk": batch.select(list(fields))
                .to_struct_array()
                .take(pa.array(np.arange(n_rows), mask=accepted)),
                "attempts": np.full(n_rows, outcome.attempts, np.int32),
                "status": np.where(
                    accepted, "delivered", "failed" if failed else "rejected"
                ),
                "waited_seconds": np.full(n_rows, outcome.waited_seconds),
                "error": pa.array(
                    [repr(outcome.error) if failed else None] * n_rows, pa.string()
                ),
            }
        )

    partitioned = (
        queued.repartition(quota.n_tasks, *within, "batch_no")
        if quota.n_tasks
        else queued
    )
    return partitioned.groupBy(*within, "batch_no").applyInArrow(send_batch, schema)


class Outbox:
    """Tracks the per-row ``statuses`` of one ``load`` and keeps the chunks of failed batches for resending.

    ``load`` identifies the data and its target. Statuses from any other load are ignored, and the first step
    overwrites them. ``version`` is the DDL of the columns that order a batch, and ``within`` lists the columns that
    scope batch numbers. ``attempts`` is cumulative across runs, and ``run_no`` is the run that last sent the row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delivery: Delivery,
        load: str,
        version: str,
        within: Sequence[str] = (),
    ):
        self.delivery = delivery
        self.within = within
        self.failure_log = f"{folder}/failure_log"
        self.version = StructType.fromDDL(version).names
        ddl = f"{version}, id string, batch_no long, {OUTCOME_SCHEMA}, last_attempts int, run_no int, batch string"
        schema = StructType.fromDDL(ddl).add(
            "chunk", StructType.fromDDL(delivery.schema.toDDL())
        )
        self.statuses = KeyedTable(spark, f"{folder}/statuses", schema, key="batch")
        previous = self.statuses.notes()
        self.is_begun = previous.get("load") == load
        self._notes = (
            previous | {"run_no": previous["run_no"] + 1}
            if self.is_begun
            else {"load": load, "run_no": 1}
        )

    @property
    def last_step(self) -> int | None:
        return self._notes.get("step")

    def send(self, queued: DataFrame, step: int = 0) -> None:
        """Send the batches of the load's next ``step``. If configured, recreate the index before the first step."""
        if not self.is_begun and self.delivery.recreate:
            self.delivery.receiver.recreate_index(self.delivery.schema)
        write_statuses = (
            self.statuses.append if self.is_begun else self.statuses.replace
        )
        write_statuses(
            self._outcomes(queued.withColumn("spent", F.lit(0))),
            lambda _: self._notes | {"step": step},
        )
        self.is_begun, self._notes["step"] = True, step

    def resend_failed(self) -> None:
        """Resend only the batches that failed every attempt, using the stored chunks. Rejected rows are not resent."""
        failed = self.read().filter(F.col("status") == "failed")
        if not failed.isEmpty():
            queued = failed.select(
                *self.version, "batch_no", F.col("attempts").alias("spent"), "chunk.*"
            )
            self.statuses.upsert(self._outcomes(queued), approve=lambda _: self._notes)

    def read(self) -> DataFrame:
        return self.statuses.read(None if self.is_begun else 0)

    def log_failures(self) -> DataFrame:
        """Write undelivered rows to ``failure_log`` and return all statuses."""
        failures = self.read().filter(F.col("status") != "delivered")
        log_entries = failures.select(
            *self.version, "batch_no", "status", "error", "chunk.*"
        )
        log_entries.write.parquet(self.failure_log, mode="overwrite")
        return self.read()

    def _outcomes(self, queued: DataFrame) -> DataFrame:
        cfg = self.delivery
        outcomes = send_batches(
            queued,
            cfg.receiver,
            cfg.retry,
            self.version,
            self.within,
            cfg.schema.names,
            cfg.quota,
        )
        return outcomes.withColumns(
            {
                "attempts": F.col("attempts") + F.col("spent"),
                "last_attempts": F.col("attempts"),
                "run_no": F.lit(self._notes["run_no"]),
                "batch": F.to_json(F.struct(*self.within, "batch_no")),
            }
        )


def require_sent(statuses: DataFrame) -> DataFrame:
    """Return ``statuses`` unchanged, or raise ``UnfinishedWorkError`` if any batch failed."""
    if n_failed := statuses.filter(F.col("status") == "failed").count():
        raise UnfinishedWorkError(
            f"{n_failed} rows are in failed batches, which the same run sends again"
        )
    return statuses


def _open_upload_outbox(
    spark: SparkSession,
    output_dir: str,
    delivery: Delivery,
    is_dry_run: bool,
    resume: bool,
) -> Outbox:
    """Open the upload queue's outbox. With ``resume``, continue the last delivery if its mode and target match."""
    mode = "rehearsal" if is_dry_run else "real"
    target = getattr(delivery.receiver, "target", None)
    prev_load = (
        KeyedTable(spark, f"{output_dir}/statuses", "batch string").notes().get("load")
    )
    prev_mode, prev_target, _ = (
        json.loads(prev_load) if prev_load else (None, None, None)
    )
    if is_dry_run and prev_mode == "real":
        raise ValueError(
            f"{output_dir} records a real delivery, which a run without a receiver would falsify"
        )
    # Receivers without a target cannot be compared, so assume the caller passed the same one.
    should_resume = (
        resume
        and prev_mode == mode
        and (None in (target, prev_target) or target == prev_target)
    )
    load = prev_load if should_resume else json.dumps([mode, target, uuid.uuid4().hex])
    return Outbox(spark, output_dir, delivery, load, "upload_id long")


def assign_batches(
    spark: SparkSession, data_dir: str, batch_size: int = UPLOAD_BATCH_SIZE
) -> DataFrame:
    """Deduplicate the upload queue and split it into fixed-size batches. Only the last batch can be partial."""
    uploads = spark.read.schema(CHUNK_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/chunk_uploads.parquet"
    )
    return in_batches(uploads.select("upload_id", "id"), batch_size)


def deliver_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    receiver: Receiver | None = None,
    retry: RetryPolicy = RetryPolicy(),
    batch_size: int = UPLOAD_BATCH_SIZE,
    quota: Quota = NO_QUOTA,
) -> DataFrame:
    """Send the whole queue. A batch that fails every attempt is recorded and doesn't stop the others.

    Without a ``receiver`` this is a dry run with simulated failures, which records retry delays without sleeping.
    A dry run raises an error if ``output_dir`` holds the statuses of a real delivery.
    """
    output_dir = output_dir or new_folder(spark, "delivery")
    if is_dry_run := receiver is None:
        receiver = DryRunReceiver(unreliable=True)
        retry = NO_SLEEP_RETRY
    delivery = Delivery(receiver, INDEX, False, batch_size, retry, quota)
    outbox = _open_upload_outbox(spark, output_dir, delivery, is_dry_run, resume=False)
    uploads = (
        spark.read.schema(CHUNK_UPLOADS_SCHEMA)
        .parquet(f"{data_dir}/chunk_uploads.parquet")
        .drop("saved_at")
    )
    outbox.send(assign_batches_by_range(uploads, batch_size))
    return outbox.log_failures().select(
        "upload_id", "id", "batch_no", "attempts", "status", "waited_seconds"
    )


def resume_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    receiver: Receiver | None = None,
    retry: RetryPolicy = RetryPolicy(),
    quota: Quota = NO_QUOTA,
) -> DataFrame:
    """Resend the batches marked as failed in the status table, running the initial delivery first if needed.

    Without a ``receiver`` this is a dry run against a recovered receiver, which raises an error on the statuses of
    a real delivery. A real receiver ignores statuses left by a dry run or by a delivery to another target.
    """
    output_dir = output_dir or new_folder(spark, "delivery")
    delivery = Delivery(
        receiver or DryRunReceiver(), INDEX, False, retry=retry, quota=quota
    )
    if not _open_upload_outbox(
        spark, output_dir, delivery, receiver is None, resume=True
    ).is_begun:
        deliver_batches(spark, data_dir, output_dir, receiver, retry, quota=quota)
    outbox = _open_upload_outbox(
        spark, output_dir, delivery, receiver is None, resume=True
    )
    outbox.resend_failed()
    return outbox.log_failures().select(
        "upload_id", "id", "batch_no", "run_no", "attempts", "status"
    )

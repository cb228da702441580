"""Incrementally deduplicate lines across documents, using an LSM tree of line hashes.

The history of a corpus is a few sorted runs, each a Parquet folder bucketed and sorted by line hash. A new batch
is reduced to its distinct hashes and sort-merge anti-joined with every run, without shuffling or sorting the runs.
The remaining hashes are new and are written as a level-0 run. A full level is compacted into one run of the next
level (O'Neil et al., 1996), which keeps the number of runs low and rewrites each hash only once per level.

All transformations are native Column expressions.
"""

from __future__ import annotations

import math
import re
import uuid
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    new_folder,
    repartition_if_small,
)
from chunkmill.llm.corpus import deduplicate_by_doc_id
from chunkmill.llm.distributed import session_setting
from chunkmill.sources.paths import escape_glob, glob_paths, qualify_path

# Hashes are the first 128 bits of SHA-256, so the collision probability for a trillion lines is about 1e-15.
_HASH_DIGITS = 32
_RUN_SCHEMA = "line_hash binary, doc_id long"
_CLEANED_SCHEMA = "doc_id long, n_lines long, dropped array<int>, text string"
_LINES_PER_BUCKET = 1 << 24
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
# Spark only uses the sort order of bucket files when this setting is enabled.
_BUCKET_ORDERING_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"

# DuckDB SQL equivalent of ``repeated_lines``.
LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


class HashRun(NamedTuple):
    """A sorted run of the hashes first seen in batches ``first`` to ``last``, each with the document that keeps it."""

    first: int
    last: int
    level: int
    n_buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}-level-{self.level}-buckets-{self.n_buckets}"


class LineHistory:
    """An append-only store, in ``folder``, of the line hashes of all batches so far. Assumes a single writer.

    Every batch uses the first batch's ``n_buckets``; allow one bucket per ten million lines in a batch. Compacted
    runs scale their bucket count with their size, so task size does not grow with the history. A run is committed
    only once Spark writes its ``_SUCCESS`` marker, so a failed batch leaves the history unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int, runs_per_level: int = 3
    ):
        if n_buckets < 1 or runs_per_level < 2:
            raise ValueError(
                "a history needs at least one bucket, and two runs per level"
            )
        # Qualify the path, because the catalog would resolve a relative one against the warehouse directory.
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.runs_per_level = runs_per_level
        self._folders = self._finished_runs()
        self._most_buckets = int(spark.conf.get(_MAX_BUCKETS_SETTING))
        self.n_buckets = min(
            (run.n_buckets for run in self._folders),
            default=min(n_buckets, self._most_buckets),
        )

    def live_runs(self) -> list[HashRun]:
        """Return the runs not superseded by compaction, oldest first. Their hashes are disjoint."""
        live: list[HashRun] = []
        for run in sorted(self._folders, key=lambda run: (run.first, -run.level)):
            if not live or run.first > live[-1].last:
                live.append(run)
        return live

    def add(self, batch_no: int, lines: DataFrame) -> DataFrame:
        """Record a batch's ``line_hash`` and ``doc_id``, and return the new hashes with their smallest ``doc_id``.

        Batch numbers must increase. Replaying a batch is idempotent: it returns the same result and writes nothing.
        Reusing a batch number with different lines raises an error, since the stored result would drop them all.
        """
        batch_run, self._folders = (
            HashRun(batch_no, batch_no, 0, self.n_buckets),
            self._finished_runs(),
        )
        if not (is_replay := batch_run in self._folders):
            if batch_no < 0 or any(run.last >= batch_no for run in self.live_runs()):
                raise ValueError(
                    f"batch {batch_no} does not come after those in {self.folder}"
                )
            with session_setting(self.spark, _BUCKET_ORDERING_SETTING, "true"):
                self._compact()
                self._write(self.unseen(lines), batch_run)
        new_hashes = self.spark.read.schema(_RUN_SCHEMA).parquet(
            escape_glob(self._folders[batch_run])
        )
        if is_replay and not self._is_same_batch(lines, new_hashes):
            raise ValueError(
                f"batch {batch_no} of {self.folder} was recorded with other lines"
            )
        return new_hashes

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the hashes not found in any run. Map-side aggregation keeps the shuffle small for frequent lines.

        The batch is repartitioned whenever the bucket count changes, about once per level. Runs are never shuffled.
        """
        new_hashes = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        n_partitions = None
        for run in self.live_runs():
            if run.n_buckets != n_partitions:
                new_hashes = new_hashes.repartition(run.n_buckets, "line_hash")
                n_partitions = run.n_buckets
            new_hashes = _merge_anti_join(new_hashes, self._read(run))
        return (
            new_hashes
            if n_partitions == self.n_buckets
            else new_hashes.repartition(self.n_buckets, "line_hash")
        )

    def unused_folders(self) -> list[str]:
        """List superseded runs and incomplete writes, which can be deleted once their batches will not be replayed."""
        self._folders = self._finished_runs()
        live_folders = {self._folders[run] for run in self.live_runs()}
        return [
            folder
            for folder in glob_paths(self.spark, self.folder, "batches-*/*")
            if folder not in live_folders
        ]

    def _is_same_batch(self, lines: DataFrame, recorded: DataFrame) -> bool:
        """Check that a replayed batch has no unseen lines and still contains every line it originally added."""
        with session_setting(self.spark, _BUCKET_ORDERING_SETTING, "true"):
            return (
                self.unseen(lines).isEmpty()
                and recorded.join(lines, recorded.columns, "left_anti").isEmpty()
            )

    def _compact(self) -> None:
        while (
            len(latest_runs := self.live_runs()[-self.runs_per_level :])
            == self.runs_per_level
        ):
            if latest_runs[0].level != latest_runs[-1].level:
                return
            hashes = reduce(DataFrame.union, map(self._read, latest_runs))
            # Grow the bucket count by powers of two, so that runs on the same level usually share it.
            n_doublings = (
                hashes.count() // (self.n_buckets * _LINES_PER_BUCKET)
            ).bit_length()
            n_buckets = min(self.n_buckets << n_doublings, self._most_buckets)
            merged_run = HashRun(
                latest_runs[0].first,
                latest_runs[-1].last,
                latest_runs[0].level + 1,
                n_buckets,
            )
            self._write(hashes.repartition(n_buckets, "line_hash"), merged_run)

    def _finished_runs(self) -> dict[HashRun, str]:
        """Map each committed run to its folder. Every write attempt uses a new folder, so nothing is overwritten."""
        folders = (
            marker.rpartition("/")[0]
            for marker in glob_paths(self.spark, self.folder, "batches-*/*/_SUCCESS")
        )
        return {
            HashRun(*map(int, re.findall(r"\d+", folder.split("/")[-2]))): folder
            for folder in folders
        }

    def _read(self, run: HashRun) -> DataFrame:
        """Read a run through a short-lived external table, since Spark only gets bucket metadata from the catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.n_buckets} BUCKETS LOCATION {{folder}}",
            folder=self._folders[run],
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _write(self, hashes: DataFrame, run: HashRun) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        folder = f"{self.folder}/{run.name}/{table}"
        writer = hashes.write.option(_SUCCESS_MARKER_SETTING, True)
        writer = writer.bucketBy(run.n_buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(table, format="parquet", path=folder)
        self._folders[run] = folder
        # The table is external, so dropping it keeps the data files.
        self.spark.sql(f"DROP TABLE {table}")


def _merge_anti_join(hashes: DataFrame, run: DataFrame) -> DataFrame:
    """Anti-join ``hashes`` with ``run`` using a left outer sort-merge join and a null filter.

    Catalyst would push a ``left_anti`` join below the batch's repartition and shuffle the run.
    """
    seen_hashes = run.select("line_hash", F.lit(True).alias("is_held")).hint("merge")
    return (
        hashes.join(seen_hashes, "line_hash", "left")
        .filter(F.col("is_held").isNull())
        .drop("is_held")
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id``, ``position`` and ``line_hash`` for lines with a trimmed length of at least ``min_chars``."""
    key = F.col("key")
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.length(key) == F.octet_length(key)
    lowercased = F.when(is_ascii, F.lower(key)).otherwise(
        F.translate(key, ascii_uppercase, ascii_lowercase)
    )
    return (
        repartition_if_small(texts, "doc_id")
        .select("doc_id", F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("key", F.btrim("line", F.lit(" \t\n\v\f\r")))
        .filter(F.length(key) >= min_chars)
        .select(
            "doc_id",
            "position",
            F.unhex(F.left(F.sha2(lowercased, 256), F.lit(_HASH_DIGITS))).alias(
                "line_hash"
            ),
        )
    )


def _without_repeats(
    texts: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Rebuild the texts without duplicate lines. Joining on both hash and ``doc_id`` avoids skew on frequent lines."""
    dropped_positions = (
        lines.join(
            first_occurrences.hint("merge"), ["line_hash", "doc_id"], "left_anti"
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("position")).alias("dropped"))
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    return (
        texts.join(broadcast_if_small(dropped_positions), "doc_id", "left")
        .withColumn("lines", _split_lines())
        .select(
            "doc_id",
            F.array_size("lines").cast("long").alias("n_lines"),
            F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
            F.when(F.col("dropped").isNotNull(), cleaned_text)
            .otherwise(F.coalesce("text", F.lit("")))
            .alias("text"),
        )
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    return deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def drop_seen_lines(
    docs: DataFrame, history: LineHistory, batch_no: int, min_chars: int = 10
) -> DataFrame:
    """Deduplicate the lines of one new batch, such as a crawl or a micro-batch, and add them to ``history``.

    A line is dropped if it appears in an earlier batch, or under a smaller ``doc_id`` in this batch. See
    ``drop_repeated_lines`` for the output schema and edge cases.
    """
    texts = _prepare_texts(docs)
    lines = _hash_lines(texts, min_chars).checkpoint()
    return _without_repeats(texts, lines, history.add(batch_no, lines))


def deduplicate_stream_lines(
    docs: DataFrame, output_dir: str, n_buckets: int, min_chars: int = 10
) -> DataFrame:
    """Apply ``drop_seen_lines`` to each available micro-batch of a stream, and return all cleaned texts so far.

    The history, cleaned texts and stream checkpoint are stored in ``output_dir``. The job can be restarted at any
    point without duplicating output, because a micro-batch is committed only once its ``_SUCCESS`` marker exists.
    """
    spark = docs.sparkSession
    cleaned_dir = f"{output_dir}/cleaned"

    def list_committed_folders(batch_glob: str) -> list[str]:
        return [
            marker.rpartition("/")[0]
            for marker in glob_paths(spark, cleaned_dir, f"{batch_glob}/*/_SUCCESS")
        ]

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        history = LineHistory(batch_df.sparkSession, f"{output_dir}/history", n_buckets)
        cleaned = drop_seen_lines(batch_df, history, batch_no, min_chars)
        if not list_committed_folders(f"batch-{batch_no}"):
            cleaned.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
                f"{cleaned_dir}/batch-{batch_no}/{uuid.uuid4().hex}"
            )

    writer = docs.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(_CLEANED_SCHEMA).parquet(
        *map(escape_glob, list_committed_folders("batch-*"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, n_batches: int = 4
) -> DataFrame:
    """Drop lines whose key appears under a smaller ``doc_id``, processing ``n_batches`` id ranges with a new history.

    A line's key is the line trimmed of ASCII whitespace and ASCII-lowercased. Lines with keys shorter than
    ``min_chars`` code points are always kept. Returns ``doc_id``, ``n_lines``, the zero-based ``dropped`` line
    numbers and the remaining ``text``. The result does not depend on ``n_batches``, and each text is hashed once.

    A null or empty text counts as one empty line. The first document with a line keeps all its occurrences, and a
    text with every line dropped becomes empty. Texts are never truncated. Ids are handled as in
    ``deduplicate_by_doc_id``, other columns are ignored, and empty input gives empty output.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    spark = docs.sparkSession
    texts = _prepare_texts(docs)
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = texts.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    batch_col = sum(
        ((F.col("doc_id") > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )

    folder = new_folder(spark, "lines")
    observation = Observation()
    hashed_lines = _hash_lines(texts, min_chars).withColumn("batch", batch_col)
    hashed_lines.observe(observation, F.count("*").alias("n_lines")).write.partitionBy(
        "batch"
    ).parquet(folder)
    lines = spark.read.schema(hashed_lines.schema).parquet(folder)

    n_buckets = math.ceil(observation.get["n_lines"] / n_batches / _LINES_PER_BUCKET)
    n_buckets = max(n_buckets, spark.sparkContext.defaultParallelism)
    history = LineHistory(spark, new_folder(spark, "line-history"), n_buckets)
    first_occurrences = [
        history.add(i, lines.filter(F.col("batch") == i)) for i in range(n_batches)
    ]
    return _without_repeats(texts, lines, reduce(DataFrame.union, first_occurrences))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's lines appear in an earlier document, and a digest of the remaining text."""
    cleaned = drop_repeated_lines(
        spark.read.parquet(f"{data_dir}/documents.parquet"), min_chars=10
    )
    n_dropped = F.array_size("dropped").cast("long").alias("n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", n_dropped, F.sha2("text", 256).alias("kept_sha256")
    )

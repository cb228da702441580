"""A versioned Parquet table that supports overwrites and upserts by key alongside concurrent readers.

Each load is hash-partitioned by key, with the partition count chosen from its size, so task size does not grow
with the table. A version is a manifest of partitions, and reading it is a plain scan of those partitions::

    index/versions/7.json                 manifest of version 7: partitions, schema and metadata (notes)
    index/load-9f2c/part=64-5-9f2c/       rows of load 9f2c whose key hash is 5 modulo 64

An upsert adds new partitions and rewrites only those that contain a matching key. A write is committed once its
manifest exists, so a failed write leaves the table unchanged. Directories are never deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chunkmill.cluster import checkpoint_and_measure, small_arrow_batches
from chunkmill.sources.paths import (
    bytes_per_folder,
    create_text_file,
    escape_glob,
    exists,
    glob_paths,
    read_text,
)

PARTITION_SIZE_SETTING = "spark.chunkmill.partitionBytes"
DEFAULT_PARTITION_BYTES = 256 << 20
# Partitions under a quarter of the target size are compacted once their count exceeds this limit.
MAX_SMALL_PARTITIONS = 16

# Called with a version's rows before commit. It can raise to abort the commit, or return metadata to store with it.
ValidationHook = Callable[[DataFrame], dict[str, Any] | None]


class Partition(NamedTuple):
    folder: str
    n_bytes: int

    @property
    def name(self) -> str:
        """The partition ID, ``<modulus>-<remainder>-<original load ID>``, which is stable across rewrites."""
        return self.folder.partition("=")[2]


class KeyedTable:
    """A table stored under ``path``, where a ``key`` may have multiple rows. Assumes a single writer.

    Rows are conformed to ``schema`` on write: extra columns are dropped and missing ones become null. Each file
    is sorted by the ``sorted_by`` columns, so that Parquet can skip pages when filtering on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str = "id",
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.sorted_by = sorted_by
        self.declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()

    @cached_property
    def schema(self) -> StructType:
        """The stored columns followed by any newly declared ones, which read as null for existing rows."""
        stored_schema = StructType.fromJson(self._manifest()["schema"])
        return StructType(
            [
                *stored_schema,
                *(
                    field
                    for field in self.declared
                    if field.name not in stored_schema.names
                ),
            ]
        )

    def exists(self) -> bool:
        return exists(self.spark, f"{self.path}/versions/1.json")

    def version(self) -> int:
        """Return the number of commits. Uses binary search, since streaming creates too many manifests to list."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, f"{self.path}/versions/{version}.json")

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return a version's metadata, accumulated since the last overwrite, and its unique commit ID, ``stamp``."""
        return self._manifest(version)["notes"]

    def partitions(self, version: int | None = None) -> list[Partition]:
        return [Partition(*entry) for entry in self._manifest(version)["partitions"]]

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a version, by default the latest. If ``keys`` are given, prune partitions that cannot contain them."""
        partitions = self.partitions(version)
        return self._scan(
            partitions if keys is None else self._reached_by(keys, partitions)
        )

    def changes(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the partitions removed, and of the partitions added, between two versions."""
        before = set(self.partitions(from_version))
        after = set(self.partitions(to_version))
        return self._scan(sorted(before - after)), self._scan(sorted(after - before))

    def replace(self, rows: DataFrame, approve: ValidationHook | None = None) -> int:
        """Overwrite the table with ``rows``, keeping only the declared columns, and return the row count."""
        version = self.version()
        added, n_rows = self._store(rows, self.declared)
        self._publish(version, added, self.declared, {}, approve)
        self.schema = self.declared
        return n_rows

    def append(self, rows: DataFrame, approve: ValidationHook | None = None) -> int:
        """Append rows without checking for existing keys, and return the number appended."""
        version = self.version()
        added, n_rows = self._store(rows, self.schema)
        self._publish(
            version,
            self._merged(self.partitions(version) + added),
            self.schema,
            self.notes(),
            approve,
        )
        return n_rows

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        approve: ValidationHook | None = None,
        expected_bytes: int = 0,
    ) -> int:
        """Atomically replace all rows that share a key with ``rows``, and delete the keys in ``deleted``.

        ``expected_bytes`` is the estimated compressed size. For a large load it avoids an extra write to measure it.
        """
        version = self.version()
        partitions, (added, n_rows) = self.partitions(version), self._store(
            rows, self.schema, expected_bytes
        )
        if partitions and (added or deleted is not None):
            keys = self._scan(added).select(self.key)
            partitions = self._without(
                keys if deleted is None else keys.union(deleted.select(self.key)),
                partitions,
            )
        self._publish(
            version,
            self._merged(partitions + added),
            self.schema,
            self.notes(),
            approve,
        )
        return n_rows

    def compact(self) -> None:
        """Repartition the whole table, so that each key maps to a single partition again."""
        version = self.version()
        self._publish(
            version,
            self._store(self.read(version), self.schema)[0],
            self.schema,
            self.notes(version),
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted partitions, which can be deleted once no job reads or writes them."""
        active = {p.folder for p in self.partitions()}
        folders = glob_paths(self.spark, self.path, "load-*/part=*")
        return [
            folder
            for folder in folders
            if "/".join(folder.split("/")[-2:]) not in active
        ]

    def _manifest(self, version: int | None = None) -> dict[str, Any]:
        if version := self.version() if version is None else version:
            return json.loads(
                read_text(self.spark, f"{self.path}/versions/{version}.json")
            )
        return {"partitions": [], "schema": StructType().jsonValue(), "notes": {}}

    def _publish(
        self,
        after: int,
        partitions: list[Partition],
        schema: StructType,
        notes: dict,
        approve: ValidationHook | None = None,
    ) -> None:
        notes = (
            notes
            | (approve and approve(self._scan(partitions, schema)) or {})
            | {"stamp": uuid.uuid4().hex}
        )
        manifest = {
            "partitions": partitions,
            "schema": schema.jsonValue(),
            "notes": notes,
        }
        create_text_file(
            self.spark, f"{self.path}/versions/{after + 1}.json", json.dumps(manifest)
        )

    def _scan(
        self, partitions: list[Partition], schema: StructType | None = None
    ) -> DataFrame:
        folders = (
            escape_glob(f"{self.path}/{partition.folder}") for partition in partitions
        )
        return self.spark.read.schema(schema or self.schema).parquet(*folders)

    def _partition_bytes(self) -> int:
        return int(
            self.spark.conf.get(PARTITION_SIZE_SETTING, str(DEFAULT_PARTITION_BYTES))
        )

    def _listed(self, load: str) -> list[Partition]:
        sizes = bytes_per_folder(
            self.spark, f"{self.path}/load-{load}", "part=*/*.parquet"
        )
        return [
            Partition(f"load-{load}/{name}", n_bytes)
            for name, n_bytes in sorted(sizes.items())
        ]

    def _modulus_for(self, n_bytes: int) -> int:
        return 1 << (n_bytes // self._partition_bytes()).bit_length()

    def _store(
        self, rows: DataFrame, schema: StructType, expected_bytes: int = 0
    ) -> tuple[list[Partition], int]:
        """Write rows, evaluating them once. Shuffle only if their estimated or actual size requires it."""
        load = uuid.uuid4().hex
        observation = Observation()
        if (modulus := self._modulus_for(expected_bytes)) > 1:
            partitions = self._divide(rows.to(schema), modulus, load)
            n_rows = self._scan(partitions, schema).count()
        else:
            rows = (
                rows.sortWithinPartitions(*self.sorted_by) if self.sorted_by else rows
            ).to(schema)
            rows = rows.observe(observation, F.count("*").alias("n_rows"))
            with small_arrow_batches(rows.sparkSession):
                rows.write.parquet(f"{self.path}/load-{load}/part=1-0-{load}")
            n_rows = observation.get["n_rows"]
            partitions = self._listed(load) if n_rows else []
        if (
            required_modulus := self._modulus_for(
                sum(partition.n_bytes for partition in partitions)
            )
        ) > modulus:
            partitions = self._divide(
                self._scan(partitions, schema), required_modulus, load
            )
        return partitions, n_rows

    def _divide(self, rows: DataFrame, modulus: int, load: str) -> list[Partition]:
        part_name = F.format_string(
            f"{modulus}-%d-{load}", F.pmod(F.xxhash64(self.key), F.lit(modulus))
        )
        # The rebalance hint splits a partition skewed by a hot key across several tasks.
        return self._write_partitions(
            rows.withColumn("_part", part_name).hint("rebalance", modulus, "_part")
        )

    def _write_partitions(self, rows: DataFrame) -> list[Partition]:
        load = uuid.uuid4().hex
        sorted_rows = rows.sortWithinPartitions(
            "_part", *self.sorted_by
        ).withColumnRenamed("_part", "part")
        with small_arrow_batches(rows.sparkSession):
            sorted_rows.write.partitionBy("part").parquet(f"{self.path}/load-{load}")
        return self._listed(load)

    def _reached_by(
        self, keys: DataFrame, partitions: list[Partition]
    ) -> list[Partition]:
        """Prune partitions by key hash. Only distinct buckets, about one per partition, are collected to the driver."""
        moduli = sorted(
            {int(partition.name.partition("-")[0]) for partition in partitions}
        )
        if moduli in ([], [1]):
            return partitions
        hashes = keys.select(
            F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)).alias(
                "hash"
            )
        )
        buckets = F.array(
            *(
                F.format_string(f"{modulus}-%d", F.pmod("hash", F.lit(modulus)))
                for modulus in moduli
            )
        )
        key_buckets = {
            name for (name,) in hashes.select(F.explode(buckets)).distinct().collect()
        }
        return [
            partition
            for partition in partitions
            if partition.name.rpartition("-")[0] in key_buckets
        ]

    def _without(self, keys: DataFrame, partitions: list[Partition]) -> list[Partition]:
        """Delete ``keys`` by scanning only the key column, then rewriting the partitions that contain a match."""
        keys, _, fits_broadcast = checkpoint_and_measure(keys)
        if not (candidates := self._reached_by(keys, partitions)):
            return partitions
        n_tasks = max(len(candidates), self.spark.sparkContext.defaultParallelism)
        keys = (
            F.broadcast(keys)
            if fits_broadcast
            else keys.distinct().repartition(n_tasks, self.key).hint("merge")
        )
        part = F.regexp_extract("_metadata.file_path", "=([^/=]+)/[^/]+$", 1).alias(
            "_part"
        )
        observation = Observation()
        matched_keys = (
            self._scan(candidates)
            .select(self.key, part)
            .join(keys, self.key, "left_semi")
        )
        matches = checkpoint_and_measure(
            matched_keys.observe(observation, F.collect_set("_part").alias("names"))
        )
        if not (affected := set(observation.get["names"])):
            return partitions

        rows = self._scan([p for p in candidates if p.name in affected]).select(
            "*", part
        )
        if fits_broadcast or matches.fits_broadcast:
            retained = rows.join(
                keys if fits_broadcast else F.broadcast(matches.rows),
                self.key,
                "left_anti",
            )
        else:
            # A join would shuffle by key and then again by partition. A window within each partition shuffles once.
            flagged = rows.unionByName(
                matches.rows.withColumn("_gone", F.lit(True)), allowMissingColumns=True
            )
            is_deleted = (
                F.count("_gone").over(Window.partitionBy("_part", self.key)) > 0
            )
            retained = (
                flagged.repartition(len(affected), "_part")
                .withColumn("_gone", is_deleted)
                .filter(~F.col("_gone"))
            )
        return [
            p for p in partitions if p.name not in affected
        ] + self._write_partitions(retained.drop("_gone"))

    def _merged(self, partitions: list[Partition]) -> list[Partition]:
        """Compact small partitions. To limit write amplification, re-merge one once smaller ones total its size."""
        size_threshold = self._partition_bytes() // 4
        small = sorted(
            (p for p in partitions if p.n_bytes < size_threshold),
            key=lambda p: -p.n_bytes,
        )
        if len(small) <= MAX_SMALL_PARTITIONS:
            return partitions
        sizes = [p.n_bytes for p in small]
        merge_start = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged, _ = self._store(self._scan(small[merge_start:]), self.schema)
        return sorted(set(partitions).difference(small[merge_start:])) + merged

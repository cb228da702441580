"""Search index readers, and the derived tables that are kept in sync with an index.

A search table is partitioned by its lookup key, such as a term, so one changed chunk has rows in many partitions.
Instead of rewriting them, an update appends the chunk's new rows with a tombstone that invalidates its rows from
earlier generations. The index version is recorded in the same commit, so staleness is always detectable and
retrying an update after a crash is idempotent.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    join_skewed,
    checkpoint_and_measure,
    small_arrow_batches,
)
from chunkmill.schema import INDEX
from chunkmill.sources.keyed_table import KeyedTable
from chunkmill.sources.paths import qualify_path

logger = logging.getLogger(__name__)

# Maximum number of keys to push down to the Parquet scan as an IN filter, which also skips pages within partitions.
_MAX_PUSHED_KEYS = 1_000

# A search table's rows, and a callback that returns the metadata to commit once they are written.
DerivedRows = tuple[DataFrame, Callable[[], dict[str, Any]]]


class ParquetIndex:
    """An index backed by a plain Parquet table of chunks. It is unversioned; ``stamp`` fingerprints its files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.rows = spark.read.schema(INDEX).parquet(path)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return all rows. The files are not partitioned by id, so ``keys`` cannot prune them."""
        return self.rows

    @cached_property
    def stamp(self) -> str:
        files = self.rows.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        return str(
            files.distinct().agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
        )


class PinnedIndex(KeyedTable):
    """A stored index pinned to the version it was opened at, for consistent reads during concurrent writes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, INDEX)
        self._version = super().version()

    def version(self) -> int:
        return self._version


Index = KeyedTable | ParquetIndex


def open_index(spark: SparkSession, data_dir: str, index_dir: str | None) -> Index:
    """Open the ingested index in ``index_dir`` with its stored schema, or ``index_chunks`` if no directory is given.

    Raises if the location has no index, since searching it would silently return no results.
    """
    if index_dir is None:
        return ParquetIndex(spark, f"{data_dir}/index_chunks.parquet")
    index = PinnedIndex(spark, index_dir)
    if not index.version():
        raise FileNotFoundError(f"there is no index at {index_dir}")
    return index


def read_search_index(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> DataFrame:
    return open_index(spark, data_dir, index_dir).read()


class SearchTable(ABC):
    """A table derived from the given ``fields`` of an index and partitioned by ``key``. Each row has an ``id``.

    It is fully rebuilt whenever the index's definition of those fields or the table's own ``settings`` change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        fields: Sequence[str],
        **settings: float,
    ):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.key = key
        self.fields = fields
        self.settings = settings
        self.rows = KeyedTable(
            spark, folder, f"{schema}, generation int", key, sorted_by=[key]
        )

    @abstractmethod
    def _derive(self, chunks: DataFrame) -> DerivedRows:
        """Derive the table's rows from the full index."""

    @abstractmethod
    def _derive_change(
        self, removed: DataFrame, added: DataFrame
    ) -> DerivedRows | None:
        """Derive rows for the added chunks, or return None to force a rebuild. Updated chunks are in both inputs."""

    def notes(self) -> dict[str, Any]:
        if not (metadata := self.rows.notes()):
            raise FileNotFoundError(
                f"there is no finished search table at {self.rows.path}"
            )
        return metadata

    def follow(self, index: Index) -> DataFrame:
        """Build or incrementally update the table, and return the rows of the index version it is synced to.

        An update reads only the index partitions changed since the last sync. Raises if given a different index.
        """
        metadata = self.rows.notes()
        location = qualify_path(self.spark, index.path)
        if metadata.get("index", location) != location:
            raise ValueError(
                f"the search table at {self.rows.path} belongs to {metadata['index']}, not to {location}"
            )
        if isinstance(index, KeyedTable):
            version = index.version()
            chunks, stamp = index.read(version), index.notes(version).get("stamp")
        else:
            version, chunks, stamp = 0, index.read(), index.stamp
        definition = {
            field: chunks.schema[field].metadata for field in self.fields
        } | self.settings
        if metadata and (metadata["index_stamp"], metadata["definition"]) == (
            stamp,
            definition,
        ):
            return chunks

        source = {
            "index": location,
            "index_version": version,
            "index_stamp": stamp,
            "definition": definition,
        }
        is_behind = (
            0 < metadata.get("index_version", 0) < version
            and metadata["definition"] == definition
        )
        is_same_lineage = (
            is_behind
            and index.notes(metadata["index_version"])["stamp"]
            == metadata["index_stamp"]
        )
        with small_arrow_batches(self.spark), small_arrow_batches(chunks.sparkSession):
            if not (is_same_lineage and self._update(index, metadata, source)):
                rows, get_metadata = self._derive(chunks.select("id", *self.fields))
                new_metadata = source | {"generation": 0, "n_voided": 0}
                self.rows.replace(
                    rows.withColumn("generation", F.lit(0)),
                    lambda _: new_metadata | get_metadata(),
                )
        return chunks

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the live rows, optionally filtered to any number of ``keys`` with partition pruning."""
        key = F.col(self.key)
        version = self.rows.version()
        if keys is None:
            rows = self.rows.read(version).filter(key.isNotNull())
        else:
            lookup_keys = checkpoint_and_measure(keys.select(self.key).distinct())
            rows = self.rows.read(version, lookup_keys.rows)
            if lookup_keys.n_rows <= _MAX_PUSHED_KEYS and lookup_keys.fits_broadcast:
                rows = rows.filter(
                    key.isin([value for (value,) in lookup_keys.rows.collect()])
                )
            else:
                rows = join_skewed(rows, lookup_keys, [self.key], "left_semi")

        columns = [name for name in self.rows.declared.names if name != "generation"]
        if not self.rows.notes(version).get("n_voided"):
            return rows.select(*columns)
        tombstones = self.rows.read(
            version, self.spark.range(1).select(F.lit(None).alias(self.key))
        ).filter(key.isNull())
        latest_deletes = tombstones.groupBy(F.col("id").alias("voided_id")).agg(
            F.max("generation").alias("voided_in")
        )
        is_deleted = (F.col("id") == F.col("voided_id")) & (
            F.col("generation") < F.col("voided_in")
        )
        return rows.join(
            broadcast_if_small(latest_deletes), is_deleted, "left_anti"
        ).select(*columns)

    def _update(
        self, index: KeyedTable, metadata: dict[str, Any], source: dict[str, Any]
    ) -> bool:
        try:
            diffs = index.changes(metadata["index_version"], source["index_version"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            logger.warning(
                "old partitions of %s are gone, so %s is built afresh",
                index.path,
                self.rows.path,
            )
            return False

        # Most rows in a rewritten partition are unchanged, so compare row hashes to detect the changes.
        # Spark's hash skips nulls, so include a null flag for each field.
        row_hash = F.xxhash64(*self.fields, *map(F.isnull, self.fields))
        before, after = (
            df.select("id", row_hash.alias(name)) for df, name in zip(diffs, "ab")
        )
        changed_ids = broadcast_if_small(
            before.join(after, "id", "full").filter(~F.expr("a <=> b")).select("id")
        )
        removed, added = (
            checkpoint_and_measure(
                df.select("id", *self.fields).join(changed_ids, "id", "left_semi")
            )
            for df in diffs
        )
        if (derived := self._derive_change(removed.rows, added.rows)) is None:
            return False

        # A tombstone is a row with a null key, so that tombstones and new rows are committed atomically.
        (rows, get_metadata), generation = derived, metadata["generation"] + 1
        updates = rows.unionByName(removed.rows.select("id"), allowMissingColumns=True)
        new_metadata = source | {
            "generation": generation,
            "n_voided": metadata["n_voided"] + removed.n_rows,
        }
        self.rows.append(
            updates.withColumn("generation", F.lit(generation)),
            lambda _: new_metadata | get_metadata(),
        )

        # Deleted rows slow down every search, so compact once tombstones outnumber the live chunks.
        if (metadata := self.notes())["n_voided"] > metadata["n_chunks"]:
            live_rows = self.read().withColumn("generation", F.lit(generation))
            self.rows.replace(live_rows, lambda _: metadata | {"n_voided": 0})
        return True

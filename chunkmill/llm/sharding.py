"""Partition a corpus into contiguous shards, minimizing the largest shard without splitting any group.

Groups are sorted by key, and their cumulative sizes give the candidate split points. A binary search finds
the minimum shard capacity at which greedy packing fits all groups. The search runs on the driver, which holds
only a coarse summary of the group boundaries and queries Spark to refine it near the chosen split points.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import ensure_checkpoint_dir, add_row_numbers
from chunkmill.llm.distributed import with_running_totals

# Grid cells collected per refinement pass, divided among the split points. More cells mean fewer passes.
_CELLS_PER_LOOK = 8192


class _GroupBoundaries:
    """Driver-side summary of group end offsets, storing the first and last in each cell of an adaptive grid.

    Any offset between those two is assumed to be a valid split point, and the cell is recorded in ``guessed``.
    The resulting capacity is a lower bound on the optimum, and is exact once no split point is approximated.
    """

    def __init__(self, group_ends: DataFrame, total: int, fan_out: int):
        self._ends = group_ends
        self._fan_out = fan_out
        self._known = [0]
        self._cell_after: dict[int, tuple[int, int]] = {}
        self.rows_before = {0: 0}
        self.guessed = {(1 << total.bit_length(), 0)}

    def refine(self) -> None:
        """Subdivide the ``(width, start)`` cells in ``guessed`` with a single table scan."""
        cells = self._ends.sparkSession.createDataFrame(
            sorted(self.guessed), "width long, start long"
        )
        start = F.col("end") - F.col("end") % F.col("width")
        refined_cells = (
            self._ends.withColumn(
                "width", F.explode(F.lit(sorted({width for width, _ in self.guessed})))
            )
            .withColumn("start", start)
            .join(F.broadcast(cells), ["width", "start"], "left_semi")
            .withColumn("width", F.ceil(F.col("width") / self._fan_out))
            .groupBy("width", start.alias("start"))
            .agg(
                F.min("end"),
                F.max("end"),
                F.min("end_row"),
                F.max("end_row"),
                F.count("*"),
            )
        )
        self._cell_after = {
            end: cell
            for end, cell in self._cell_after.items()
            if cell not in self.guessed
        }
        for (
            width,
            start,
            first_end,
            last_end,
            first_row,
            last_row,
            n_ends,
        ) in refined_cells.collect():
            self.rows_before |= {first_end: first_row, last_end: last_row}
            if n_ends > 2:
                self._cell_after[first_end] = (width, start)
        self._known = sorted(self.rows_before)

    def around(self, place: int) -> tuple[int, int]:
        """Return the nearest candidate split points at or before, and at or after, the offset ``place``."""
        place = min(max(place, 0), self._known[-1])
        index = bisect_right(self._known, place) - 1
        lower = self._known[index]
        if lower == place:
            return place, place
        if lower in self._cell_after:
            self.guessed.add(self._cell_after[lower])
            return place, place
        return lower, self._known[index + 1]


def _find_min_capacity(boundaries: _GroupBoundaries, total: int, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        split_point = 0
        for _ in range(n_shards):
            split_point = boundaries.around(split_point + capacity)[0]
        return split_point == total

    return bisect_left(range(total + 1), True, key=is_feasible)


def _find_balanced_boundaries(
    boundaries: _GroupBoundaries, total: int, n_shards: int, capacity: int
) -> list[int]:
    """Choose split points as evenly spaced as ``capacity`` allows, to avoid underfilling the last shards.

    Each split also reserves a group for every later shard, which an even split would not do before a very large group.
    """
    earliest, latest = [total], [total]
    for _ in range(n_shards - 1):
        earliest.append(boundaries.around(earliest[-1] - capacity)[1])
        latest.append(boundaries.around(latest[-1] - 1)[0])
    splits = [0]
    for n_remaining in range(n_shards, 0, -1):
        even_split = splits[-1] + (total - splits[-1]) // n_remaining
        lower, upper = boundaries.around(even_split)
        nearest = (
            lower
            if even_split - lower <= upper - even_split and lower > splits[-1]
            else upper
        )
        if latest[n_remaining - 1] > splits[-1]:
            nearest = min(nearest, latest[n_remaining - 1])
        splits.append(
            min(
                max(nearest, earliest[n_remaining - 1]),
                boundaries.around(splits[-1] + capacity)[0],
            )
        )
    return splits


def assign_shards(
    rows: DataFrame, n_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Assign each row a 0-based ``shard`` and a consecutive, 0-based ``slot`` within that shard.

    Rows with the same ``group`` stay together, sorted by ``order``. The largest shard's total ``size`` is minimal
    over all contiguous partitions of the sorted groups. Driver memory grows with the number of shards and with
    the logarithm of the total size.

    Every row is assigned, including duplicates and rows with nulls; tied rows get adjacent slots. Null keys form
    one group, and sizes that are null or below 1 count as 1. With fewer groups than shards, some shards stay
    empty. Empty input produces empty output. Existing ``shard`` and ``slot`` columns are overwritten, and all
    other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    keyed_rows = rows.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        group.alias("group"),
        order.alias("order"),
    )
    numbered_rows = add_row_numbers(keyed_rows.orderBy("group", "order"), "place")

    groups = numbered_rows.groupBy("group").agg(
        F.sum("size").alias("size"), (F.max("place") + 1).alias("end_row")
    )
    group_ends = (
        with_running_totals(groups.drop("group"), ["end_row"], end=F.col("size"))
        .drop("size")
        .checkpoint()
    )
    total = group_ends.agg(F.max("end")).first()[0] or 0

    boundaries = _GroupBoundaries(
        group_ends,
        total,
        fan_out=max(4, _CELLS_PER_LOOK >> (n_shards - 1).bit_length()),
    )
    while boundaries.guessed:
        boundaries.refine()
        capacity = _find_min_capacity(boundaries, total, n_shards)
        boundaries.guessed.clear()
        splits = _find_balanced_boundaries(boundaries, total, n_shards, capacity)

    # Bin row numbers by stride to turn the range join into an equi-join. The lookup has at most 2 * n_shards rows.
    stride = boundaries.rows_before[total] // n_shards + 1
    shard_lookup = spark.createDataFrame(
        [
            (stride_start, shard, first_row, end_row)
            for shard, (first_row, end_row) in enumerate(
                pairwise(boundaries.rows_before[split] for split in splits)
            )
            for stride_start in range(first_row - first_row % stride, end_row, stride)
        ],
        "stride_start long, shard int, first_place long, end_place long",
    )
    row_number = F.col("place")
    sharded_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", row_number - F.col("first_place"))
    )
    return (
        numbered_rows.withColumn("stride_start", row_number - row_number % stride)
        .join(F.broadcast(shard_lookup), "stride_start")
        .filter(
            (row_number >= F.col("first_place")) & (row_number < F.col("end_place"))
        )
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, balancing shards by byte size and co-locating identical texts.

    A document's size is its UTF-8 length plus one separator byte; null text counts as empty. Adding a shard moves
    every boundary, so ``grown_shard`` (the assignment with one more shard) is not guaranteed and is left null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    sharded = assign_shards(
        doc_metadata,
        n_shards,
        size=F.col("size"),
        group=F.col("digest"),
        order=F.col("doc_id"),
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

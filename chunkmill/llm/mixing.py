"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. Within each source, documents are range-sorted by that key to compute
a running total of their sizes. A source's budget consists of full epochs plus a remainder, which is allocated
to documents in key order and may end mid-document. Only IDs and sizes are sorted; texts are shuffled once, when
the plan is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import ensure_checkpoint_dir, join_skewed
from chunkmill.llm.corpus import SPACE, WORD, deduplicate_by_doc_id
from chunkmill.llm.distributed import with_running_totals


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumn("is_unnamed", F.col("source").isNull())
    )
    ranked_sources = with_running_totals(
        sources, ["is_unnamed", "source"], place=F.lit(1)
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked_sources.select(
        "source",
        F.get(weights, ((F.col("place") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


def _allocate_capped_targets(
    sources: DataFrame, total_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        n_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (total_ratio * n_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    A budget of ``total_ratio`` times the corpus word count is split by ``weights`` (``source``, ``weight``), with
    each source capped at ``max_epochs`` times its own word count. Returns ``doc_id``, ``size``, ``source_size``,
    ``target``, ``taken`` and ``source``. For each source, ``taken`` sums to the target, rounded to the nearest
    word. The plan is deterministic for a given seed.

    Null or empty texts have size 0 and contribute no words. A null source is treated as a regular source. Sources
    without a positive weight contribute no words, and multiple weights for one source are summed. Duplicate
    texts count as separate documents, and ties on the hash key are broken by ID. IDs are handled by
    ``deduplicate_by_doc_id``, other columns are ignored, and empty input produces empty output.
    """
    if total_ratio < 0 or max_epochs < 0:
        raise ValueError("total_ratio and max_epochs must not be negative")
    ensure_checkpoint_dir(docs.sparkSession)

    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("source_key")
    doc_sizes = (
        deduplicate_by_doc_id(docs.select("doc_id", "text", "source"))
        .select(
            "doc_id",
            source_key,
            F.zeroifnull(F.regexp_count("text", F.lit(WORD)))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("random_key"),
        )
        .checkpoint()
    )
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(source_key)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .fillna({"weight": 0.0})
        .checkpoint()
    )
    targets = _allocate_capped_targets(sources, total_ratio, max_epochs)
    running_totals = with_running_totals(
        doc_sizes,
        ["random_key", "doc_id"],
        within=["source_key"],
        words_so_far=F.col("size"),
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    remainder = budget % epoch_size
    n_epochs = ((budget - remainder) / epoch_size).cast("long")
    unallocated_words = F.greatest(
        remainder - (F.col("words_so_far") - F.col("size")), F.lit(0)
    )
    return join_skewed(running_totals, targets, ["source_key"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (n_epochs * F.col("size") + F.least(unallocated_words, "size")).alias("taken"),
        "source_key.source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus with the input columns, repeating each document once per epoch that samples it.

    If a source's budget ends mid-document, that document's final copy is truncated after its last sampled word.
    Documents that contribute no words are dropped. IDs are handled by ``deduplicate_by_doc_id``.
    """
    allocations = plan.filter(F.col("taken") > 0).select("doc_id", "size", "taken")
    doc_epochs = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(allocations, "doc_id")
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1)),
        )
    )
    n_words = F.col("taken") - F.col("epoch") * F.col("size")
    words_with_whitespace = F.regexp_extract_all(
        "row.text", F.lit(rf"\G{SPACE}*+{WORD}"), 0
    )
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, n_words.cast("int")), ""
    )
    text = F.when(n_words < F.col("size"), truncated_text).otherwise(F.col("row.text"))
    return doc_epochs.withColumn("row", F.col("row").withField("text", text)).select(
        "row.*"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_mix(docs, assign_cyclic_weights(docs), total_ratio=1.5, max_epochs=2)

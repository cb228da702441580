"""Build training shards from raw documents: language filter, near-deduplication, decontamination, mixing, sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the input tables. Its output is written to
Parquet and read back by the next stage, so losing an executor recomputes at most one stage. Documents require
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Extra columns pass through regardless of name, except
that the last stage sets ``shard`` and ``slot``. Texts of any length are read in full, and empty input produces
empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///tables hdfs:///shards
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import broadcast_if_small, new_folder
from chunkmill.llm.corpus import deduplicate_by_doc_id
from chunkmill.llm.decontamination import find_benchmark_items
from chunkmill.llm.jaccard import group_similar_texts
from chunkmill.llm.language import (
    LanguageModel,
    predict_languages,
    train_language_model,
)
from chunkmill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from chunkmill.llm.sharding import assign_shards

log = logging.getLogger(__name__)

N_SHARDS = 8
# The first two stages send texts to Python workers. Each task holds several copies of a batch off-heap, so they
# use smaller Arrow batches than Spark's 64 MB default. ``run`` restores the session's original setting.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose language ``model`` cannot identify. The default model is trained on the corpus's labels.

    This drops texts that are null, have no letters or are ambiguous between two languages. Other rows, including
    duplicates, are unchanged, except that a null ``lang`` is filled in. If there is no model and no labels to
    train on, a warning is logged and every text containing a letter is kept.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    model = model or train_language_model(docs)
    if not model.languages:
        log.warning(
            "no document has a lang and no model was given, so languages are not checked"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = predict_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return (
        predictions.filter(~F.col("ambiguous"))
        .select(labelled_row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per connected component, using a Jaccard threshold of 0.8 on five-word shingles.

    Texts without words never match and are kept. Rows are deduplicated by id, and null ids are dropped.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    components = group_similar_texts(docs, shingle_words=5, threshold=0.8)
    representatives = components.filter(F.col("doc_id") == F.col("component_id"))
    return deduplicate_by_doc_id(docs).join(representatives, "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a 50-word passage from a longer item.

    Null and empty texts are kept. Rows are deduplicated by id before matching, and null ids are dropped.
    """
    deduped_docs = deduplicate_by_doc_id(docs)
    matches = find_benchmark_items(
        deduped_docs,
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
        passage_words=50,
    )
    return deduped_docs.join(
        broadcast_if_small(matches.select("doc_id")), "doc_id", "left_anti"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the corpus's word count, with source weights cycling through 3, 1, 2 and at most two epochs.

    A document appears once per epoch in which it is sampled, and one per source is truncated to fit the budget.
    Null counts as a source. Texts without words and null ids are dropped, and rows are deduplicated by id.
    """
    plan = plan_mix(docs, assign_cyclic_weights(docs), total_ratio=1.5, max_epochs=2)
    return apply_mix(docs, plan).withColumn("n_chars", F.length("text").cast("long"))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, regardless of content, a ``shard`` and a ``slot``. Shards are shuffled and balanced by bytes.

    A document's epochs are identical rows that differ only by position in the stored input. Ordering by a hash
    of id and position spreads them out, so that a trainer does not read the same text twice in a row.
    """
    size = F.zeroifnull(F.octet_length("text")) + 1
    shuffle_key = F.xxhash64("doc_id", F.monotonically_increasing_id())
    return assign_shards(
        docs, N_SHARDS, size=size, group=shuffle_key, order=F.col("doc_id")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            stage_dir = new_folder(spark, name)
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
            docs = spark.read.parquet(stage_dir)
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run(spark, args.tables).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()

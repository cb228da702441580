"""Jobs over multiple chunk sources: merge separate runs into one index, and run federated search across indexes."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import (
    broadcast_if_small,
    join_skewed,
    skew_safe_lookup_join,
    new_folder,
    add_row_numbers,
    repartition_if_small,
)
from chunkmill.functions.chunks import ACCEPTED, extract_doc_ordinal, validate_chunk
from chunkmill.functions.vectors import l1_norm
from chunkmill.operators.chunking import BpeTokenizer, Tokenizer
from chunkmill.operators.embedding import EmbeddingConfig
from chunkmill.operators.indexing import LoadRejectedError
from chunkmill.operators.keyword_search import (
    FILTERS,
    TermCounts,
    find_keyword_hits,
    prepare_keyword_search,
    select_top_hits,
)
from chunkmill.operators.ranking import N_CANDIDATES, fuse_rankings
from chunkmill.operators.vector_search import find_nearest_chunks
from chunkmill.plans.ingest import ingest_corpus_with_embeddings
from chunkmill.schema import (
    EMBEDDING_DIMENSIONS,
    INDEX,
    SEARCH_QUERIES_SCHEMA,
    TEXT_FIELDS,
    get_embedding_model,
    get_embedding_dimensions,
    with_embedding_metadata,
)
from chunkmill.sources.corpus import CORPUS_TABLE
from chunkmill.sources.keyed_table import KeyedTable
from chunkmill.sources.snapshots import (
    SNAPSHOTS_TABLE,
    list_snapshot_files,
    read_snapshot_records,
)

log = logging.getLogger(__name__)

MERGED_IDS_SCHEMA = "id string, path string, old_id string"

# To be unique across indexes, a chunk id is prefixed with its index's position, zero-padded to this many digits.
_OFFSET_DIGITS = 4
_LONG_DIGITS = 18


def read_merged_ids(index: KeyedTable) -> DataFrame:
    """Read each merged chunk's ``path`` and ``old_id``, for the committed merges listed in the index metadata."""
    merge_dirs = (
        f"{index.path}/merges/{merge_id}"
        for merge_id in index.notes().get("merges", [])
    )
    return index.spark.read.schema(MERGED_IDS_SCHEMA).parquet(*merge_dirs)


def _next_document_number(chunks: DataFrame) -> int:
    digits = F.ltrim(extract_doc_ordinal(F.col("id")), F.lit("0"))
    (max_ordinal,) = (
        chunks.filter(digits.isNotNull())
        .agg(F.max(F.struct(F.length(digits), digits)))
        .first()
    )
    return int(max_ordinal[1] or 0) + 1 if max_ordinal else 0


def _add_to_numeric_string(base: int, offset: Column) -> Column:
    """Return ``base + offset`` as a string. Adds to the low digits and carries, as ``base`` may overflow any Spark type."""
    high, low = divmod(base, 10**_LONG_DIGITS)

    def format_digits(high_part: int, low_part: Column) -> Column:
        return F.format_string(
            f"{high_part}%0{_LONG_DIGITS}d" if high_part else "%d", low_part
        )

    low_after_carry = offset + (low - 10**_LONG_DIGITS)
    return F.when(low_after_carry < 0, format_digits(high, offset + low)).otherwise(
        format_digits(high + 1, low_after_carry)
    )


def merge_runs(index: KeyedTable, location: str, output_dir: str) -> int:
    """Append snapshot files not yet merged, treating each as a separate run, and return the number of new rows.

    Every run numbers its documents from 0, so they are renumbered above the index's maximum, in path and record
    order. Existing rows are never rewritten. Corrupt files are listed in ``broken_files``, and records that are
    invalid or have no document ordinal in ``failure_log``. Each file is deduplicated by id, keeping the last record.
    """
    spark, existing_rows = index.spark, index.read()
    merged_paths = broadcast_if_small(read_merged_ids(index).select("path").distinct())
    files = list_snapshot_files(spark, location, None).join(
        merged_paths, "path", "left_anti"
    )
    records = read_snapshot_records(
        files, None, f"{output_dir}/broken_files", index.schema
    )

    doc_ordinal = extract_doc_ordinal(F.col("id"))
    validation_result = validate_chunk(get_embedding_dimensions(index.schema))
    is_orphan = (validation_result == ACCEPTED) & doc_ordinal.isNull()
    validated = records.withColumn(
        "verdict", F.when(is_orphan, "no_document").otherwise(validation_result)
    )
    validated.filter(F.col("verdict") != ACCEPTED).write.parquet(
        f"{output_dir}/failure_log", mode="overwrite"
    )

    # Group and sort only the ids, so text and vectors go straight from the stored records to the index.
    accepted = validated.filter(F.col("verdict") == ACCEPTED)
    latest_records = (
        accepted.groupBy("path", "id")
        .agg(F.max("record_no").alias("record_no"))
        .withColumn("document", doc_ordinal)
    )
    documents = latest_records.groupBy("path", "document").agg(
        F.min("record_no").alias("first_record")
    )
    numbered_docs = add_row_numbers(documents.orderBy("path", "first_record"), "place")
    new_ordinal = _add_to_numeric_string(
        _next_document_number(existing_rows), F.col("place")
    )
    new_id = F.concat(
        F.lit("doc_"), new_ordinal, F.regexp_replace("id", r"\Adoc_[0-9]+", "")
    )
    id_mapping = join_skewed(latest_records, numbered_docs, ["path", "document"])
    id_mapping = id_mapping.select(
        new_id.alias("id"), "path", F.col("id").alias("old_id"), "record_no"
    )

    merge_id = uuid.uuid4().hex
    id_mapping.write.parquet(f"{index.path}/merges/{merge_id}")
    id_mapping = spark.read.schema(id_mapping.schema).parquet(
        f"{index.path}/merges/{merge_id}"
    )
    if id_mapping.isEmpty():
        return 0

    def validate_merge(merged_rows: DataFrame) -> dict[str, Any]:
        sides = (merged_rows, 1), (existing_rows, -1), (id_mapping, -1)
        signed_ids = [df.select("id", F.lit(sign).alias("sign")) for df, sign in sides]
        checksum = F.xxhash64("id").cast("decimal(20,0)") * F.col("sign")
        if any(
            reduce(DataFrame.union, signed_ids)
            .agg(F.sum("sign"), F.sum(checksum))
            .first()
        ):
            raise LoadRejectedError(
                f"the merge would lose or repeat rows, so {index.path} stays as it is"
            )
        return {"merges": [*index.notes().get("merges", []), merge_id]}

    return index.append(
        accepted.drop("id").join(broadcast_if_small(id_mapping), ["path", "record_no"]),
        validate_merge,
    )


def merge_runs_into_index(
    spark: SparkSession,
    data_dir: str,
    snapshots: str = SNAPSHOTS_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge snapshots from separate runs into the index, remapping ids so that collisions overwrite nothing.

    Returns the index, with the source file and original id of each merged row. The merge is idempotent.
    """
    output_dir = output_dir or new_folder(spark, "merge-runs")
    index = KeyedTable(spark, f"{output_dir}/index", INDEX)
    if not index.exists():
        index.replace(
            repartition_if_small(
                spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet"),
                "id",
            )
        )
    log.info(
        "%d rows were merged into %s",
        merge_runs(index, f"{data_dir}/{snapshots}", output_dir),
        index.path,
    )
    index_rows = index.read().select(
        *TEXT_FIELDS, l1_norm(F.col("embedding")).alias("embedding_l1")
    )
    with_lineage = index_rows.join(
        broadcast_if_small(read_merged_ids(index)), "id", "left"
    )
    return with_lineage.select("id", "path", "old_id", *index_rows.columns[1:])


class PrecomputedEmbedder(NamedTuple):
    """No-op embedder for an unavailable model whose query vectors are already in the ``embedding`` column."""

    model: str

    def add_to(self, queries: DataFrame, text_col: str) -> DataFrame:
        return queries


def search_indexes(
    index_dirs: Mapping[str, str],
    queries: DataFrame,
    models: Sequence[EmbeddingConfig | PrecomputedEmbedder],
    k: int = 10,
    postings_dir: str | None = None,
) -> DataFrame:
    """Run a filtered hybrid search across named indexes without merging them, returning one ranking per query.

    Term statistics are pooled, so keyword scores are comparable across indexes. Cosine similarities from different
    models are not, so each index gets its own vector ranking, using the model named in its schema. Raises if that
    model is not in ``models``. Postings are stored under ``postings_dir``, if given. Ties are broken by
    ``index_name`` and ``id``.
    """
    spark = queries.sparkSession
    index_names = sorted(index_dirs)
    models_by_name = {model.model: model for model in models}
    if not 0 < len(index_names) <= 10**_OFFSET_DIGITS:
        raise ValueError(f"there must be from 1 to {10**_OFFSET_DIGITS} indexes")
    model_names = [
        get_embedding_model(KeyedTable(spark, index_dirs[name], INDEX).schema)
        for name in index_names
    ]

    def prefix_ids(df: DataFrame, position: int) -> DataFrame:
        return df.withColumn(
            "id", F.concat(F.lit(f"{position:0{_OFFSET_DIGITS}d}"), "id")
        )

    chunks = []
    term_counts = []
    vector_hits = []
    queries_by_model = {}
    for position, (name, model) in enumerate(zip(index_names, model_names)):
        index, index_counts = prepare_keyword_search(
            spark,
            "",
            queries,
            index_dirs[name],
            postings_dir and f"{postings_dir}/{name}",
        )
        if model not in models_by_name:
            raise ValueError(
                f"the index {name} needs the model {model}, which is not among {sorted(models_by_name)}"
            )
        if model not in queries_by_model:
            queries_by_model[model] = (
                models_by_name[model].add_to(queries, "query_text").checkpoint()
            )
        chunks.append(
            prefix_ids(index.select("id", *FILTERS.values(), "content"), position)
        )
        term_counts.append(
            index_counts._replace(chunks=prefix_ids(index_counts.chunks, position))
        )
        vector_hits.append(
            prefix_ids(
                find_nearest_chunks(
                    index, queries_by_model[model], N_CANDIDATES, FILTERS
                ),
                position,
            )
        )

    matches, n_chunks, total_lengths = zip(*term_counts)
    pooled_counts = TermCounts(
        reduce(DataFrame.union, matches), sum(n_chunks), sum(total_lengths)
    )
    all_chunks = reduce(DataFrame.union, chunks)
    keyword_hits = find_keyword_hits(pooled_counts, queries, N_CANDIDATES, all_chunks)
    hits = select_top_hits(
        fuse_rankings(keyword_hits, reduce(DataFrame.union, vector_hits)), k
    )
    return skew_safe_lookup_join(hits, all_chunks, ["id"]).select(
        "query_id",
        "rank",
        F.get(
            F.lit(index_names), F.left("id", F.lit(_OFFSET_DIGITS)).cast("int")
        ).alias("index_name"),
        F.substr("id", F.lit(_OFFSET_DIGITS + 1)).alias("id"),
        "score",
        "keyword_rank",
        "vector_rank",
        "content",
    )


def search_across_indexes(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    archive_model: PrecomputedEmbedder = PrecomputedEmbedder("archive"),
    embedding: EmbeddingConfig = EmbeddingConfig(),
    tokenizer: Tokenizer = BpeTokenizer(),
    k: int = 10,
) -> DataFrame:
    """Search the 'archive' index of historical chunks and the 'corpus' index together, each with its own model.

    An index missing from ``output_dir`` is built first. Existing indexes are not modified.
    """
    output_dir = output_dir or new_folder(spark, "search-indexes")
    index_dirs = {name: f"{output_dir}/{name}/index" for name in ("archive", "corpus")}
    archive = KeyedTable(
        spark,
        index_dirs["archive"],
        with_embedding_metadata(INDEX, EMBEDDING_DIMENSIONS, archive_model.model),
    )
    if not archive.exists():
        archive.replace(
            repartition_if_small(
                spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet"),
                "id",
            )
        )
    if not KeyedTable(spark, index_dirs["corpus"], INDEX).exists():
        corpus_dir = f"{output_dir}/corpus"
        ingest_corpus_with_embeddings(
            spark,
            data_dir,
            corpus,
            corpus_dir,
            embedding=embedding,
            tokenizer=tokenizer,
        )
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    return search_indexes(index_dirs, queries, [archive_model, embedding], k)

"""Jobs for a live index: search ingested data, incrementally sync a folder, and migrate the embedding model.

Each index change is committed atomically, so a failed run leaves the previous version readable.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.cluster import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    join_skewed,
    skew_safe_lookup_join,
    new_folder,
    repartition_if_small,
)
from chunkmill.functions.text import extract_terms
from chunkmill.functions.vectors import l1_norm
from chunkmill.operators.chunking import (
    BpeTokenizer,
    ChunkRule,
    Tokenizer,
    split_into_chunks,
)
from chunkmill.operators.documents import FILE_ORDER, to_documents, with_row_text
from chunkmill.operators.embedding import EmbeddingConfig
from chunkmill.operators.enrichment import enrich, build_shareholder_lookup
from chunkmill.operators.indexing import validate_and_deduplicate_uploads
from chunkmill.operators.keyword_search import (
    FILTERS,
    find_keyword_hits,
    prepare_keyword_search,
)
from chunkmill.operators.ranking import (
    N_CANDIDATES,
    CorpusEmbedder,
    embedding_scorer,
    evaluate_hits,
    rerank,
)
from chunkmill.operators.vector_search import find_nearest_chunks
from chunkmill.plans.ingest import ingest_corpus_with_embeddings
from chunkmill.schema import (
    CHUNK_UPLOADS_SCHEMA,
    INDEX,
    RELEVANCE_LABELS_SCHEMA,
    SEARCH_QUERIES_SCHEMA,
    TEXT_FIELDS,
    get_embedding_model,
)
from chunkmill.sources.corpus import CORPUS_TABLE, read_records, route_files
from chunkmill.sources.files import list_files
from chunkmill.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# Sync state: one row per chunk with its enrichment join keys, plus one row per file with a null id.
MANIFEST_SCHEMA = "path string, stamp long, id string, name string, filename string"


def search_stored_index(
    index_dir: str,
    queries: DataFrame,
    embedding: EmbeddingConfig = EmbeddingConfig(),
    k: int = 10,
    postings_dir: str | None = None,
) -> DataFrame:
    """Return each query's top ``k`` filtered hits for each ``method``: 'fulltext', 'vector' and 'semantic'.

    Raises if ``embedding`` does not match the index's model. Precomputed query embeddings are ignored.
    """
    spark = queries.sparkSession
    embedding.require_match(
        KeyedTable(spark, index_dir, embedding.index_for(INDEX)).schema
    )
    index, term_counts = prepare_keyword_search(
        spark, "", queries, index_dir, postings_dir
    )

    candidates = find_keyword_hits(
        term_counts, queries, N_CANDIDATES, index
    ).checkpoint()
    keyword_hits = candidates.filter(F.col("rank") <= k)
    vector_hits = find_nearest_chunks(
        index, embedding.add_to(queries, "query_text"), k, FILTERS
    )
    semantic_hits = rerank(
        candidates, index, queries, embedding_scorer(embedding), k, embedding.n_tasks
    )
    hits = (
        keyword_hits.withColumn("method", F.lit("fulltext"))
        .unionByName(vector_hits.withColumn("method", F.lit("vector")))
        .unionByName(
            semantic_hits.drop("keyword_rank").withColumn("method", F.lit("semantic"))
        )
    )
    return skew_safe_lookup_join(hits, index, ["id"]).select(
        "query_id", "method", "rank", "id", "score", "actionnaires", "content"
    )


def ingest_and_search(
    spark: SparkSession,
    data_dir: str,
    corpus: str = CORPUS_TABLE,
    output_dir: str | None = None,
    embedding: EmbeddingConfig = EmbeddingConfig(),
    tokenizer: Tokenizer = BpeTokenizer(),
    k: int = 10,
) -> DataFrame:
    """Ingest the corpus with embeddings, upsert the queued uploads, and search the resulting index.

    Chunks, uploads and queries share one embedder. Uploads are validated as received: rejected rows go to
    ``failure_log``, and valid rows are re-embedded, replacing their original vectors.
    """
    output_dir = output_dir or new_folder(spark, "ingest-search")
    uploads = spark.read.schema(CHUNK_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/chunk_uploads.parquet"
    )
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )

    ingest_corpus_with_embeddings(
        spark, data_dir, corpus, output_dir, embedding=embedding, tokenizer=tokenizer
    )
    valid_uploads = validate_and_deduplicate_uploads(
        uploads, ["upload_id"], f"{output_dir}/failure_log"
    )
    KeyedTable(spark, f"{output_dir}/index", INDEX).upsert(
        embedding.add_durably(valid_uploads, output_dir)
    )
    return search_stored_index(f"{output_dir}/index", queries, embedding, k)


def _with_vectors(
    chunks: DataFrame, index: DataFrame, embedding: EmbeddingConfig, output_dir: str
) -> DataFrame:
    """Add embeddings, reusing the index's by content hash. Each new text is embedded once and flagged ``embedded``."""
    digest = F.sha2("content", 256).alias("digest")
    distinct_texts = (
        chunks.select(digest, "id", "content").dropDuplicates(["digest"]).checkpoint()
    )
    stored_vectors = index.filter(F.col("embedding").isNotNull()).select(
        digest, "id", "embedding"
    )
    reused_vectors = (
        join_skewed(
            stored_vectors, distinct_texts.select("digest"), ["digest"], "left_semi"
        )
        .groupBy("digest")
        .agg(F.min_by("embedding", "id").alias("embedding"))
        .checkpoint()
    )
    new_texts = distinct_texts.join(reused_vectors, "digest", "left_anti").drop(
        "digest"
    )
    new_vectors = embedding.add_durably(new_texts, output_dir).select(
        digest, "embedding"
    )
    vectors = reused_vectors.withColumn("embedded", F.lit(False)).unionByName(
        new_vectors.withColumn("embedded", F.lit(True))
    )
    return join_skewed(chunks.select("*", digest), vectors, ["digest"]).drop("digest")


def sync_corpus_to_index(
    spark: SparkSession,
    location: str,
    index_dir: str,
    output_dir: str | None = None,
    rule: ChunkRule = ChunkRule(),
    embedding: EmbeddingConfig = EmbeddingConfig(),
    tokenizer: Tokenizer = BpeTokenizer(),
) -> DataFrame:
    """Incrementally sync the index in ``index_dir`` to exactly match the chunks of a folder or table of files.

    A manifest stored with the index tracks file modification times and sizes. Unchanged files are not read, but
    their chunks are re-enriched if the lookup changes. If another job has written the index since the last sync,
    all files are reread. Only text with no vector in the index is embedded, so a rerun is a no-op. Raises if the
    index uses a different embedding model; if its model is unknown, its vectors are recomputed.

    Returns every id in the index before or after the sync, with its ``action`` ('added', 'updated', 'deleted'
    or 'kept'), whether its text was ``embedded``, and its current values.
    """
    output_dir = output_dir or new_folder(spark, "sync")
    ensure_checkpoint_dir(spark)
    tokenizer.require_vocabulary(spark)
    index = KeyedTable(spark, index_dir, embedding.index_for(INDEX))
    embedding.require_match(index.schema)
    existing_rows = index.read()
    if get_embedding_model(index.schema) is None:
        existing_rows = existing_rows.withColumn(
            "embedding", F.lit(None).cast("array<float>")
        )
        index.schema = embedding.index_for(index.schema)
    manifest = KeyedTable(
        spark, f"{index.path}/manifest/{index.version()}", MANIFEST_SCHEMA, key="path"
    ).read()

    fingerprint = F.xxhash64("modified_at", "n_bytes", F.lit(repr((rule, tokenizer))))
    files = route_files(list_files(spark, location)).withColumn("stamp", fingerprint)
    source_files = files.filter(F.col("route").isin("csv", "txt"))
    known_files = manifest.filter(F.col("id").isNull()).select("path", "stamp")
    changed_files = source_files.join(
        broadcast_if_small(known_files), ["path", "stamp"], "left_anti"
    )
    to_read = changed_files.unionByName(files.filter(F.col("route") == "lookup"))
    records = read_records(
        to_read, f"{output_dir}/unreadable_files", prepare=with_row_text
    )

    # Derive each document's ordinal from its path and row number so its ids stay stable when other files change.
    is_lookup = F.col("route") == "lookup"
    lookup = build_shareholder_lookup(
        records.filter(is_lookup), FILE_ORDER
    ).checkpoint()
    documents = to_documents(
        enrich(repartition_if_small(records.filter(~is_lookup), *FILE_ORDER), lookup)
    )
    new_chunks = split_into_chunks(
        documents, F.concat_ws("-", F.md5("path"), "row_no"), rule, tokenizer
    )
    new_chunks = new_chunks.select("path", "name", *TEXT_FIELDS).checkpoint()
    unchanged_entries = join_skewed(
        manifest, source_files.select("path", "stamp"), ["path", "stamp"], "left_semi"
    )

    # Detect changes by row hash so that only changed rows are shuffled in full.
    digest = F.sha2(
        F.to_json(F.struct(*(name for name in TEXT_FIELDS if name != "actionnaires"))),
        256,
    )
    desired_rows = new_chunks.select(
        "id", "actionnaires", digest.alias("digest")
    ).unionByName(
        enrich(unchanged_entries.filter(F.col("id").isNotNull()), lookup).select(
            "id", "actionnaires"
        ),
        allowMissingColumns=True,
    )
    stored_state = F.struct(
        "actionnaires",
        digest.alias("digest"),
        F.col("embedding").isNotNull().alias("has_vector"),
    )
    same_text = F.col("wanted.digest").isNull() | (
        F.col("wanted.digest") == F.col("stored.digest")
    )
    same_shareholders = F.col("wanted.actionnaires").eqNullSafe(
        F.col("stored.actionnaires")
    )
    action = (
        F.when(F.col("wanted").isNull(), "deleted")
        .when(F.col("stored").isNull(), "added")
        .when(same_text & same_shareholders & F.col("stored.has_vector"), "kept")
        .otherwise("updated")
    )
    actions = (
        desired_rows.select("id", F.struct("actionnaires", "digest").alias("wanted"))
        .join(existing_rows.select("id", stored_state.alias("stored")), "id", "full")
        .select(
            "id",
            action.alias("action"),
            "wanted.actionnaires",
            F.isnotnull("wanted.digest").alias("is_fresh"),
        )
        .checkpoint()
    )

    to_upsert = actions.filter(F.col("action").isin("added", "updated"))
    shareholder_updates = to_upsert.filter(~F.col("is_fresh")).select(
        "id", "actionnaires"
    )
    changed_chunks = new_chunks.join(to_upsert, "id", "left_semi").select(*TEXT_FIELDS)
    re_enriched = (
        existing_rows.drop("actionnaires")
        .join(broadcast_if_small(shareholder_updates), "id")
        .select(*TEXT_FIELDS)
    )
    upsert_rows = _with_vectors(
        changed_chunks.union(re_enriched).checkpoint(),
        existing_rows,
        embedding,
        output_dir,
    )
    if not index.exists() or not actions.filter(F.col("action") != "kept").isEmpty():
        n_changed = index.upsert(
            upsert_rows, deleted=actions.filter(F.col("action") == "deleted")
        )
        log.info("%d rows of %s were added, updated or deleted", n_changed, index.path)

    file_entries = changed_files.select("path", "stamp")
    entries = (
        join_skewed(new_chunks, file_entries, ["path"])
        .select(*manifest.columns)
        .unionByName(unchanged_entries)
    )
    new_manifest = KeyedTable(
        spark, f"{index.path}/manifest/{index.version()}", MANIFEST_SCHEMA, key="path"
    )
    new_manifest.replace(entries.unionByName(file_entries, allowMissingColumns=True))

    synced_rows = index.read().select(
        "id",
        "actionnaires",
        "content",
        l1_norm(F.col("embedding")).alias("embedding_l1"),
    )
    return (
        actions.select("id", "action")
        .join(upsert_rows.select("id", "embedded"), "id", "left")
        .fillna({"embedded": False})
        .join(synced_rows, "id", "left")
    )


def migrate_index_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embedding: EmbeddingConfig | None = None,
    k: int = 10,
) -> DataFrame:
    """Re-embed every row of the index with a new model, then search it and evaluate the hits.

    If ``embedding`` is omitted, a model is trained on the indexed text and saved to ``models/<n>``, where ``n``
    is the index version being replaced; load it with ``CorpusEmbedder.load`` for later ingests and
    searches. Queries that share no term with the index get no hits. The mean nDCG is written to ``quality``.
    """
    output_dir = output_dir or new_folder(spark, "migrate")
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    labels = spark.read.schema(RELEVANCE_LABELS_SCHEMA).parquet(
        f"{data_dir}/relevance_labels.parquet"
    )
    source_table = KeyedTable(spark, f"{output_dir}/index", INDEX)
    if not source_table.exists():
        source_table.replace(
            repartition_if_small(
                spark.read.schema(INDEX).parquet(f"{data_dir}/index_chunks.parquet"),
                "id",
            )
        )

    chunks = repartition_if_small(source_table.read().drop("embedding"), "id")
    if embedding is None:
        embedder = CorpusEmbedder.learn(chunks)
        embedder.save(spark, f"{output_dir}/models/{source_table.version()}")
        embedding = EmbeddingConfig(embedder)
    migrated_table = KeyedTable(
        spark, source_table.path, embedding.index_for(source_table.schema)
    )
    migrated_table.replace(embedding.add_durably(chunks, output_dir))
    index = migrated_table.read()

    query_terms = queries.select(
        "query_id", F.explode(extract_terms(F.col("query_text"))).alias("term")
    )
    index_terms = index.select(F.explode(extract_terms(F.col("content"))).alias("term"))
    shared_terms = join_skewed(
        index_terms, query_terms.select("term").distinct(), ["term"], "left_semi"
    ).distinct()
    matched_queries = queries.join(
        join_skewed(query_terms, shared_terms, ["term"], "left_semi"),
        "query_id",
        "left_semi",
    )
    hits = find_nearest_chunks(
        index, embedding.add_to(matched_queries, "query_text"), k
    ).checkpoint()

    query_metrics = evaluate_hits(
        hits.withColumn("method", F.lit("vector")),
        ["vector"],
        labels,
        index,
        queries,
        k,
    )
    quality = query_metrics.agg(
        F.count("*").alias("n_queries"), F.avg("ndcg").alias("mean_ndcg")
    )
    quality.write.parquet(f"{output_dir}/quality", mode="overwrite")
    log.info(
        "over %d judged queries the mean nDCG is %s",
        *spark.read.parquet(f"{output_dir}/quality").first(),
    )
    return hits

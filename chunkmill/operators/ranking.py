"""Rank fusion, reranking, offline model training and retrieval evaluation.

A scorer is a Column expression over a candidate's ``query_text``, ``query_embedding``, ``content``, ``embedding``
and ``keyword_score``; higher means more relevant. Spark prunes the columns that the scorer does not use.

Every job reads ``index_chunks``, or the index that an ingest job wrote to ``index_dir``. If ``postings_dir`` is
set, keyword search uses the postings stored there.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.cluster import (
    ensure_checkpoint_dir,
    join_skewed,
    skew_safe_lookup_join,
    new_folder,
    repartition_if_small,
)
from chunkmill.functions.vectors import (
    PARTIAL_SUMS_SCHEMA,
    cosine,
    pack_vectors,
    sum_partial_matrices,
    to_matrix,
    unit_rows,
)
from chunkmill.operators.embedding import TERM, EmbeddingConfig, term_hash
from chunkmill.operators.keyword_search import (
    TermCounts,
    find_keyword_hits,
    prepare_keyword_search,
    load_term_counts,
    select_top_hits,
    compute_query_weights,
)
from chunkmill.operators.vector_search import IvfTable, find_nearest_chunks
from chunkmill.remote import (
    NO_QUOTA,
    Quota,
    RetryPolicy,
    Service,
    extract_in_request_order,
)
from chunkmill.schema import RELEVANCE_LABELS_SCHEMA, SEARCH_QUERIES_SCHEMA
from chunkmill.sources.search_table import read_search_index, open_index

N_CANDIDATES = 50
# Rank constant for reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).
FUSION_OFFSET = 60
N_FOLDS = 5

_TEXTS_PER_BLOCK = 256
_RIDGE_PENALTY = 1.0


def retrieve_hybrid_candidates(
    index: DataFrame, term_counts: TermCounts, queries: DataFrame
) -> DataFrame:
    return fuse_rankings(
        find_keyword_hits(term_counts, queries, N_CANDIDATES),
        find_nearest_chunks(index, queries, N_CANDIDATES),
    )


def fuse_rankings(keyword_hits: DataFrame, vector_hits: DataFrame) -> DataFrame:
    """Merge each query's keyword and vector hits, returning both ranks and the reciprocal rank fusion ``score``."""
    return (
        keyword_hits.withColumn("keyword_rank", F.col("rank"))
        .unionByName(
            vector_hits.withColumn("vector_rank", F.col("rank")),
            allowMissingColumns=True,
        )
        .groupBy("query_id", "id")
        .agg(
            F.sum(1 / (FUSION_OFFSET + F.col("rank"))).alias("score"),
            F.max("keyword_rank").alias("keyword_rank"),
            F.max("vector_rank").alias("vector_rank"),
        )
    )


def with_texts_and_vectors(
    pairs: DataFrame, index: DataFrame, queries: DataFrame
) -> DataFrame:
    """Join texts and embeddings onto (``query_id``, ``id``) pairs, dropping pairs with no matching query or chunk."""
    pairs_with_chunks = skew_safe_lookup_join(
        pairs, index.select("id", "content", "embedding"), ["id"]
    )
    query_inputs = queries.select(
        "query_id", "query_text", F.col("embedding").alias("query_embedding")
    )
    return join_skewed(pairs_with_chunks, query_inputs, ["query_id"])


def rerank(
    candidates: DataFrame,
    index: DataFrame,
    queries: DataFrame,
    scorer: Column,
    k: int,
    n_tasks: int | None = None,
) -> DataFrame:
    """Rescore keyword hits and return the top ``k`` per query. The scorer runs in ``n_tasks`` tasks if set."""
    candidates = candidates.withColumnsRenamed(
        {"rank": "keyword_rank", "score": "keyword_score"}
    )
    pairs = with_texts_and_vectors(candidates, index, queries)
    # Co-locate each query's candidates so that the scorer can process them in one call.
    pairs = (
        pairs.repartition(n_tasks, "query_id")
        if n_tasks
        else pairs.repartition("query_id")
    )
    scored = pairs.sortWithinPartitions("query_id").select(
        "query_id", "id", scorer.alias("score"), "keyword_rank"
    )
    return select_top_hits(scored, k)


def embedding_scorer(config: EmbeddingConfig = EmbeddingConfig()) -> Column:
    """Build a scorer that embeds the query and content and returns their cosine similarity (0 for a zero vector)."""

    @F.arrow_udf("double")
    def text_cosine(query_texts: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(
            _text_cosines(config, query_texts.to_pylist(), contents.to_pylist())
        )

    return text_cosine.asNondeterministic()("query_text", "content")


def _text_cosines(
    config: EmbeddingConfig, left: list[str | None], right: list[str | None]
) -> np.ndarray:
    row_by_text = {text: row for row, text in enumerate(dict.fromkeys(left + right))}
    vectors = unit_rows(config.vectors(list(row_by_text)))
    return np.einsum(
        "ij,ij->i",
        *(vectors[[row_by_text[text] for text in side]] for side in (left, right)),
    ).clip(-1, 1)


def hosted_scorer(
    service: Service,
    model: str,
    quota: Quota = NO_QUOTA,
    retry: RetryPolicy = RetryPolicy(),
) -> Column:
    """Build a scorer that calls a hosted reranking service.

    Sends ``{model, query, documents: [{title, text}]}`` and expects ``{results: [{index, relevance_score}]}``.
    The index has no separate title for ranking, so a chunk's content is sent as both title and body.
    """

    def request_scores(query_text: str, contents: list[str]) -> list[float]:
        documents = [{"title": content, "text": content} for content in contents]
        with quota.request():
            response = service(
                {"model": model, "query": query_text, "documents": documents}
            )
        return extract_in_request_order(
            response["results"], "relevance_score", len(contents)
        )

    @F.arrow_udf("double")
    def hosted_score(query_texts: pa.Array, contents: pa.Array) -> pa.Array:
        rows_by_query = defaultdict(list)
        scores = np.zeros(len(contents))
        for row, query_text in enumerate(query_texts.to_pylist()):
            rows_by_query[query_text].append(row)
        for query_text, rows in rows_by_query.items():
            for start in range(0, len(rows), N_CANDIDATES):
                batch_rows = rows[start : start + N_CANDIDATES]
                scores[batch_rows] = retry.call(
                    request_scores, query_text, contents.take(batch_rows).to_pylist()
                )
        return pa.array(scores)

    return hosted_score.asNondeterministic()("query_text", "content")


def offline_ranking_service(request: dict[str, Any]) -> dict[str, Any]:
    """Simulate a hosted reranker using the cosine similarity of hashed vectors, for dry runs with no API cost."""
    texts = [document["text"] for document in request["documents"]]
    scores = _text_cosines(EmbeddingConfig(), [request["query"]] * len(texts), texts)
    return {
        "results": [
            {"index": index, "relevance_score": score}
            for index, score in enumerate(scores)
        ]
    }


def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    index_dir: str | None = None,
    postings_dir: str | None = None,
    cells_dir: str | None = None,
) -> DataFrame:
    """Combine keyword and vector search into one ranking per query using reciprocal rank fusion.

    Fusing ranks avoids normalizing the two scores. A query with hits from only one search keeps that ranking.
    If ``cells_dir`` is set, vector search is approximate and uses the IVF table there. When both the postings
    and IVF tables are up to date, no index rows are read.
    """
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    index = open_index(spark, data_dir, index_dir)
    term_counts = load_term_counts(index, queries, postings_dir)
    if cells_dir is None:
        return select_top_hits(
            retrieve_hybrid_candidates(index.read(), term_counts, queries), k
        )
    ivf_table = IvfTable(spark, cells_dir)
    ivf_table.follow(index)
    return select_top_hits(
        fuse_rankings(
            find_keyword_hits(term_counts, queries, N_CANDIDATES),
            ivf_table.search(queries, N_CANDIDATES),
        ),
        k,
    )


def semantic_rerank(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    scorer: Column | None = None,
    index_dir: str | None = None,
    postings_dir: str | None = None,
) -> DataFrame:
    """Rerank each query's keyword candidates by content, using the offline embedder by default."""
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    index = open_index(spark, data_dir, index_dir)
    candidates = find_keyword_hits(
        load_term_counts(index, queries, postings_dir), queries, N_CANDIDATES
    ).checkpoint()
    return rerank(
        candidates,
        index.read(keys=candidates),
        queries,
        embedding_scorer() if scorer is None else scorer,
        k,
    )


def rerank_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    service: Service = offline_ranking_service,
    model: str = "offline-dry-run",
    quota: Quota = NO_QUOTA,
    retry: RetryPolicy = RetryPolicy(),
    index_dir: str | None = None,
    postings_dir: str | None = None,
) -> DataFrame:
    """Rerank keyword candidates with a hosted model, writing the hits to Parquet to avoid repeating paid calls.

    If ``service`` is omitted, this is a dry run against the offline service, as shown in the ``model`` column.
    """
    output_dir = output_dir or new_folder(spark, "rerank-hosted")
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    index = open_index(spark, data_dir, index_dir)
    candidates = find_keyword_hits(
        load_term_counts(index, queries, postings_dir), queries, N_CANDIDATES
    ).checkpoint()
    chunks = index.read(keys=candidates)
    scorer = hosted_scorer(service, model, quota, retry)
    hits = rerank(candidates, chunks, queries, scorer, k, quota.n_tasks).withColumn(
        "model", F.lit(model)
    )
    hits.write.parquet(f"{output_dir}/hits", mode="overwrite")
    return spark.read.schema(hits.schema).parquet(f"{output_dir}/hits")


@dataclass(frozen=True, eq=False)
class CorpusEmbedder:
    """Latent semantic analysis embedder (Deerwester et al., 1990). Co-occurring terms get similar vectors.

    A text is embedded by projecting its TF-IDF weights onto the corpus's top singular vectors. There is no
    minimum term frequency. Terms are hashed into a fixed number of buckets, which bounds the model size.
    ``positions`` maps each bucket to its row in ``idf`` and ``directions``, or -1 if it is absent from the corpus.
    """

    positions: np.ndarray
    idf: np.ndarray
    directions: np.ndarray
    is_free = True

    @classmethod
    def learn(
        cls,
        texts: DataFrame,
        dimensions: int = 96,
        n_buckets: int = 1 << 18,
        n_iterations: int = 3,
    ) -> Self:
        """Fit on the full ``content`` column. The defaults cap the model at 100 MB regardless of vocabulary size."""

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_buckets, np.int64)
            for batch in batches:
                for text in batch["content"].to_pylist():
                    counts[
                        _term_buckets(text, n_buckets)
                    ] += 1  # Duplicate indices are incremented only once.
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "df": counts[counts > 0]}
            )

        texts = texts.select("content").dropna()
        partial_counts = texts.mapInArrow(count_doc_frequencies, "bucket long, df long")
        doc_frequencies = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("df").alias("df"))
            .toArrow()
            .sort_by("bucket")
        )
        embedder = cls(
            positions=_bucket_positions(
                doc_frequencies["bucket"].to_numpy(), n_buckets
            ),
            idf=np.log(
                (texts.count() + 1) / (doc_frequencies["df"].to_numpy() + 0.5)
            ).astype(np.float32),
            directions=np.random.default_rng(0).standard_normal(
                (doc_frequencies.num_rows, dimensions), np.float32
            ),
        )
        for _ in range(n_iterations):
            embedder = replace(
                embedder, directions=_run_subspace_iteration(texts, embedder)
            )
        return embedder

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write one row per used bucket. A trailing sentinel row of zeros preserves the shape of an empty model."""
        model = {
            "bucket": np.append(
                np.flatnonzero(self.positions >= 0), len(self.positions)
            ),
            "idf": np.pad(self.idf, (0, 1)),
            "vector": pack_vectors(np.pad(self.directions, [(0, 1), (0, 0)])),
        }
        spark.createDataFrame(pa.table(model)).write.parquet(
            model_dir, mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        model = spark.read.parquet(model_dir).toArrow().sort_by("bucket")
        buckets = model["bucket"].to_numpy()
        idf = model["idf"].to_numpy()
        return cls(
            _bucket_positions(buckets[:-1], buckets[-1]),
            idf[:-1],
            to_matrix(model["vector"])[:-1],
        )

    @property
    def dimensions(self) -> int:
        return self.directions.shape[1]

    @property
    def model(self) -> str:
        arrays = (
            self.positions.astype(np.int64),
            self.idf.astype(np.float32),
            self.directions.astype(np.float32),
        )
        return f"corpus-{hashlib.sha256(b''.join(map(np.ndarray.tobytes, arrays))).hexdigest()[:16]}"

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        used_rows, weights = self.weights(texts)
        return unit_rows(weights @ self.directions[used_rows].astype(np.float64))

    def weights(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the model rows used by ``texts`` and their TF-IDF weights in each text."""
        text_positions = (
            self.positions[_term_buckets(text, len(self.positions))] for text in texts
        )
        known_positions = [positions[positions >= 0] for positions in text_positions]
        used_rows, columns = np.unique(
            np.concatenate(known_positions), return_inverse=True
        )
        counts = np.zeros((len(texts), len(used_rows)), np.float32)
        np.add.at(
            counts,
            (
                np.repeat(np.arange(len(texts)), list(map(len, known_positions))),
                columns,
            ),
            1,
        )
        return used_rows, np.log1p(counts) * self.idf[used_rows]


def _term_buckets(text: str, n_buckets: int) -> np.ndarray:
    return np.fromiter(map(term_hash, TERM.findall(text.lower())), np.int64) % n_buckets


def _bucket_positions(used_buckets: np.ndarray, n_buckets: int) -> np.ndarray:
    positions = np.full(n_buckets, -1, np.int32)
    positions[used_buckets] = np.arange(len(used_buckets))
    return positions


def _run_subspace_iteration(texts: DataFrame, embedder: CorpusEmbedder) -> np.ndarray:
    """Run one subspace iteration (Halko, Martinsson and Tropp, 2011), multiplying X'X by ``directions``."""
    broadcast_embedder = texts.sparkSession.sparkContext.broadcast(embedder)

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_embedder.value
        product = np.zeros_like(model.directions)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_PER_BLOCK):
                used_rows, weights = model.weights(
                    batch["content"][start : start + _TEXTS_PER_BLOCK].to_pylist()
                )
                weights = unit_rows(weights, np.float32)
                product[used_rows] += weights.T @ (
                    weights @ model.directions[used_rows]
                )
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {"position": nonzero_rows, "vector": pack_vectors(product[nonzero_rows])}
        )

    product = sum_partial_matrices(
        texts.mapInArrow(compute_partial_product, PARTIAL_SUMS_SCHEMA),
        embedder.directions.shape,
    )
    broadcast_embedder.destroy()
    # Orthonormalize the columns. If the corpus has fewer texts than dimensions, the extra columns are zero.
    product = product.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(product.T @ product)
    is_nonzero = eigenvalues > 1e-10 * eigenvalues.max()
    return (
        product
        @ (eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1)))
    ).astype(np.float32)


def train_corpus_embedder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: int = 96,
    index_dir: str | None = None,
) -> DataFrame:
    """Train an embedder on the indexed text only, save it to ``output_dir/model``, and score the labeled pairs."""
    output_dir = output_dir or new_folder(spark, "corpus-embedder")
    index = read_search_index(spark, data_dir, index_dir)
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    labels = spark.read.schema(RELEVANCE_LABELS_SCHEMA).parquet(
        f"{data_dir}/relevance_labels.parquet"
    )

    index = repartition_if_small(index, "id")
    embedder = CorpusEmbedder.learn(index, dimensions)
    embedder.save(spark, f"{output_dir}/model")

    labeled_pairs = (
        labels.dropna(subset="grade")
        .groupBy("query_id", "id")
        .agg(F.max("grade").alias("grade"))
    )
    score = F.round(embedding_scorer(EmbeddingConfig(embedder)), 6)
    return with_texts_and_vectors(labeled_pairs, index, queries).select(
        "query_id", "id", "grade", score.alias("score")
    )


def _ranking_features() -> dict[str, Column]:
    log_keyword_score = F.log1p("keyword_score")
    similarity = cosine("query_embedding", "embedding")
    has_vectors = similarity.isNotNull().cast("double")
    return {
        "keywords": log_keyword_score,
        "similarity": F.zeroifnull(similarity),
        "has_vectors": has_vectors,
        "keywords_with_vectors": log_keyword_score * has_vectors,
        "length": F.log1p(F.zeroifnull(F.octet_length("content"))),
    }


def load_learned_scorer(spark: SparkSession, model_dir: str) -> Column:
    """Load the scorer saved by ``train_reranker``, a weighted sum of five features."""
    features = _ranking_features()
    return sum(
        features[row.feature] * row.weight
        for row in spark.read.parquet(model_dir).collect()
    )


def agreement(scored: DataFrame) -> DataFrame:
    """Compute pairwise ranking accuracy per ``method``.

    This is the fraction of same-query pairs with different grades in which the higher-graded row scores higher.
    Scores equal to four decimals are ties and count as 0.5. Cumulative counts per score avoid materializing the
    pairs and bound each query's window by its number of distinct scores rather than its row count.
    """
    group_keys = ("method", "query_id", "score")
    counts = (
        scored.withColumn("score", F.round("score", 4))
        .groupBy(*group_keys)
        .pivot("grade")
        .count()
        .fillna(0)
    )
    cumulative_window = Window.partitionBy("method", "query_id").orderBy("score")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    n_lower_grade = F.lit(0)
    n_agreed = F.lit(0.0)
    n_compared = F.lit(0)
    for grade in sorted(counts.columns[len(group_keys) :], key=int):
        n_agreed += counts[grade] * (
            F.sum(n_lower_grade).over(cumulative_window) - n_lower_grade / 2
        )
        n_compared += counts[grade] * F.sum(n_lower_grade).over(full_window)
        n_lower_grade += counts[grade]
    return (
        counts.select(
            "method", n_agreed.alias("n_agreed"), n_compared.alias("n_compared")
        )
        .groupBy("method")
        .agg(
            F.sum("n_compared").alias("n_comparisons"),
            F.try_divide(F.sum("n_agreed"), F.sum("n_compared")).alias("agreement"),
        )
    )


def _compute_fold_scatter_matrices(
    examples: DataFrame, columns: Sequence[str]
) -> np.ndarray:
    """Compute the scatter matrix of ``columns`` for each fold, mean-centering them within each query."""
    entries = {
        f"sum_{i}_{j}": (i, j)
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    }
    per_query = examples.groupBy("fold", "query_id").agg(
        *(
            (F.covar_pop(columns[i], columns[j]) * F.count("*")).alias(name)
            for name, (i, j) in entries.items()
        )
    )
    scatter = np.zeros((N_FOLDS, len(columns), len(columns)))
    for fold, *sums in per_query.groupBy("fold").sum(*entries).collect():
        for (i, j), total in zip(entries.values(), sums):
            scatter[fold, i, j] = scatter[fold, j, i] = total
    return scatter


def _fit_ridge_weights(fold_scatter_matrices: np.ndarray) -> list[float]:
    """Fit ridge regression weights on the given folds, with the last variable as the target."""
    scatter = fold_scatter_matrices.sum(axis=0)
    penalty = _RIDGE_PENALTY * np.eye(len(scatter) - 1)
    return np.linalg.solve(scatter[:-1, :-1] + penalty, scatter[:-1, -1]).tolist()


def train_reranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
    postings_dir: str | None = None,
) -> DataFrame:
    """Train a reranker on relevance labels and return each labeled pair's out-of-fold score, splitting by query.

    The model is a ridge regression of grade on features, both centered per query because only the order within
    a query matters. One aggregation computes every fold's scatter matrix, so all six models need a single pass.
    Under ``output_dir``, ``model`` holds the model trained on all folds and ``agreement`` the comparison with BM25.
    """
    output_dir = output_dir or new_folder(spark, "reranker")
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    index, term_counts = prepare_keyword_search(
        spark, data_dir, queries, index_dir, postings_dir
    )
    labels = spark.read.schema(RELEVANCE_LABELS_SCHEMA).parquet(
        f"{data_dir}/relevance_labels.parquet"
    )

    labeled_pairs = (
        labels.dropna(subset="grade")
        .groupBy("query_id", "id")
        .agg(F.max("grade").alias("grade"))
    )
    with_weights = join_skewed(
        labeled_pairs, compute_query_weights(term_counts, queries), ["query_id"], "left"
    )
    with_counts = join_skewed(with_weights, term_counts.chunks, ["id"], "left")
    pairs = term_counts.score(with_counts, "grade").withColumnRenamed(
        "score", "keyword_score"
    )
    features = _ranking_features()
    examples = with_texts_and_vectors(
        pairs, repartition_if_small(index, "id"), queries
    ).select(
        *pairs.columns,
        F.pmod("query_id", F.lit(N_FOLDS)).cast("int").alias("fold"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    examples = examples.checkpoint()

    scatter = _compute_fold_scatter_matrices(examples, [*features, "grade"])
    model = spark.createDataFrame(
        pa.table({"feature": list(features), "weight": _fit_ridge_weights(scatter)})
    )
    model.write.parquet(f"{output_dir}/model", mode="overwrite")

    out_of_fold_weights = [
        _fit_ridge_weights(np.delete(scatter, fold, axis=0)) for fold in range(N_FOLDS)
    ]
    held_out_weights = F.lit(out_of_fold_weights)[F.col("fold")]
    score = sum(
        F.col(name) * held_out_weights[position]
        for position, name in enumerate(features)
    )
    scored = examples.withColumn("score", F.round(score, 6))
    scores_by_method = scored.withColumnsRenamed(
        {"score": "learned", "keyword_score": "fulltext"}
    ).unpivot(["query_id", "grade"], ["learned", "fulltext"], "method", "score")
    agreement(scores_by_method).write.parquet(
        f"{output_dir}/agreement", mode="overwrite"
    )
    return scored.select("query_id", "id", "grade", "fold", "score")


def evaluate_hits(
    hits: DataFrame,
    methods: Sequence[str],
    labels: DataFrame,
    index: DataFrame,
    queries: DataFrame,
    k: int,
) -> DataFrame:
    """Compute nDCG and reciprocal rank over the top ``k`` hits for each query and ``method``.

    A pair with multiple labels takes its highest grade, and unlabeled pairs count as irrelevant. Queries with no
    relevant chunk in the index are excluded.
    """
    ensure_checkpoint_dir(hits.sparkSession)
    positive_labels = (
        labels.filter(F.col("grade") > 0)
        .groupBy("query_id", "id")
        .agg(F.max("grade").alias("grade"))
    )
    relevant = skew_safe_lookup_join(
        positive_labels, index.select("id"), ["id"]
    ).checkpoint()
    dcg = F.sum(F.col("grade") / F.log2(F.col("rank") + 1))
    ideal_dcg = (
        select_top_hits(relevant.withColumn("score", F.col("grade")), k)
        .groupBy("query_id")
        .agg(dcg.alias("ideal_gain"))
    )
    ideal_metrics = (
        relevant.groupBy("query_id")
        .agg(F.count("*").alias("n_relevant"))
        .join(ideal_dcg, "query_id")
        .join(queries, "query_id", "left_semi")
        .withColumn("method", F.explode(F.lit(list(methods))))
    )
    hit_metrics = (
        hits.filter(F.col("rank") <= k)
        .join(relevant, ["query_id", "id"])
        .groupBy("query_id", "method")
        .agg(
            F.count("*").cast("int").alias("n_found"),
            dcg.alias("gain"),
            (1 / F.min("rank")).alias("reciprocal_rank"),
        )
    )
    return (
        ideal_metrics.join(hit_metrics, ["query_id", "method"], "left")
        .withColumn("ndcg", F.col("gain") / F.col("ideal_gain"))
        .select(
            "query_id", "method", "n_relevant", "n_found", "ndcg", "reciprocal_rank"
        )
        .fillna(0)
    )


def evaluate_retrieval(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    index_dir: str | None = None,
    postings_dir: str | None = None,
) -> DataFrame:
    """Evaluate keyword, vector and hybrid search against relevance labels to measure the benefit of embeddings."""
    if k > N_CANDIDATES:
        raise ValueError(
            f"each method has only {N_CANDIDATES} candidates to judge, not {k}"
        )
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    index, term_counts = prepare_keyword_search(
        spark, data_dir, queries, index_dir, postings_dir
    )
    labels = spark.read.schema(RELEVANCE_LABELS_SCHEMA).parquet(
        f"{data_dir}/relevance_labels.parquet"
    )

    # The fused results include the keyword and vector rankings, so one search covers all three methods.
    rank_columns = {
        "fulltext": "keyword_rank",
        "vector": "vector_rank",
        "hybrid": "rank",
    }
    hits = (
        select_top_hits(
            retrieve_hybrid_candidates(index, term_counts, queries), 2 * N_CANDIDATES
        )
        .select(
            "query_id",
            "id",
            *(F.col(column).alias(method) for method, column in rank_columns.items()),
        )
        .unpivot(["query_id", "id"], list(rank_columns), "method", "rank")
    )
    return evaluate_hits(hits, list(rank_columns), labels, index, queries, k)

"""Batch retrieval by key, by filter and by keywords, over a table of queries.

Keyword relevance is BM25 (Robertson and Zaragoza, 2009), with statistics over the whole index. Each chunk
is scored within its partition, from its own term counts, so only the top-scoring pairs per query are shuffled.

Every job searches ``index_chunks``, or the index that an ingest stored in ``index_dir``. Given a ``postings_dir``,
it first builds or refreshes the search tables there, then reads only the partitions for its terms and filter
values. When fetching the fields of hits, a stored index is pruned to the partitions that can contain them.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chunkmill.cluster import (
    broadcast_if_small,
    join_skewed,
    skew_safe_lookup_join,
    checkpoint_and_measure,
    new_folder,
    add_row_numbers,
    repartition_if_small,
)
from chunkmill.functions.chunks import extract_doc_ordinal, extract_token_offset
from chunkmill.functions.text import extract_terms
from chunkmill.schema import RELEVANCE_LABELS_SCHEMA, SEARCH_QUERIES_SCHEMA, TEXT_FIELDS
from chunkmill.sources.search_table import DerivedRows, Index, SearchTable, open_index

K1, B = 1.2, 0.75
# Maps each query filter column to the index field it applies to, most selective first.
FILTERS = {
    "filter_link": "search_result_link",
    "filter_title": "search_result_title",
    "filter_filename": "filename",
    "filter_language": "page_language",
}

POSTINGS_SCHEMA = "term string, id string, tf int, doc_len int"
# Sentinel term that cannot occur in text. Every chunk, even one without terms, is counted once under it, so the
# index totals are computed in the same pass.
MATCH_ALL_TERM = ""
# A task holds its postings in memory while counting and sorting them, at about 40 times the size of the input text.
_COUNTED_BYTES_PER_TASK = 4 << 20
# A task holds a running sum for each of its candidate (chunk, query) pairs.
_SCORED_CHUNKS_PER_TASK = 20_000

# A term's k-th highest saturation is rounded down to one of these, so it can be found by counting, without a sort.
_SATURATION_LEVELS = (2.0, 1.75, 1.5, 1.25, 1.0, 0.5)


class TermCounts(NamedTuple):
    """BM25 inputs for a batch of queries: index-wide totals and the candidate ``chunks``.

    Each chunk has an ``id``, a ``doc_len`` and ``tfs``, a map of term frequencies for the query terms.
    """

    chunks: DataFrame
    n_chunks: int
    total_length: int

    def saturation(self, tf: Column) -> Column:
        """Return the BM25 term frequency saturation, a term's score contribution before IDF weighting."""
        avg_doc_len = self.total_length / self.n_chunks if self.total_length else 1.0
        return (K1 + 1) / (
            1 + (K1 * (1 - B) + K1 * B / avg_doc_len * F.col("doc_len")) / tf
        )

    def score(self, pairs: DataFrame, *carried: str) -> DataFrame:
        """Compute the BM25 ``score`` of distinct (chunk, weighted query) pairs; 0 if they share no term."""
        # Explode and sum use code generation, and are many times faster than a higher-order function on the array.
        term_score = F.col("idf") * self.saturation(F.try_element_at("tfs", "term"))
        return (
            pairs.select(
                "query_id", "id", *carried, "doc_len", "tfs", F.inline_outer("weights")
            )
            .groupBy("query_id", "id", *carried)
            .agg(F.zeroifnull(F.sum(term_score)).alias("score"))
        )


def select_top_hits(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query with their ``rank``, by ``score`` rounded to six decimals, then ``id``.

    Spark applies the limit in each task before the shuffle, so no task has to collect all of a query's candidates.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    other_columns = [
        name for name in scored.columns if name not in ("query_id", "id", "score")
    ]
    return (
        scored.withColumn("score", F.round("score", 6))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "id",
            "score",
            *other_columns,
        )
        .filter(F.col("rank") <= k)
    )


def require_filterable(index: DataFrame, filters: Mapping[str, str]) -> None:
    filterable = {
        field.name for field in index.schema if field.metadata.get("filterable")
    }
    if unfilterable := sorted(set(filters.values()) - filterable):
        raise ValueError(
            f"the index cannot be filtered on {unfilterable}; it can on {sorted(filterable)}"
        )


def _build_filter_conditions(
    filters: Mapping[str, str],
) -> tuple[Column, Column, Column]:
    """Return a query's join key (its most selective filter), a chunk's join keys, and the full filter predicate.

    "Equal unless the filter is null" is not an equi-join, so we join on one filter and apply the rest afterwards.
    """
    query_key = F.coalesce(
        *(F.concat(F.lit(f"{field}="), column) for column, field in filters.items())
    )
    chunk_keys = F.array_compact(
        F.array(*(F.concat(F.lit(f"{field}="), field) for field in filters.values()))
    )
    predicates = (
        F.isnull(column) | (F.col(column) == F.col(field))
        for column, field in filters.items()
    )
    return query_key, chunk_keys, reduce(operator.and_, predicates)


def _explode_filter_scopes(chunks: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Return one row per non-null filter value of each chunk, with all of the chunk's filter fields."""
    return chunks.select(
        F.explode(_build_filter_conditions(filters)[1]).alias("scope"),
        "id",
        *filters.values(),
    )


class FilterTable(SearchTable):
    """Inverted index from filter values to chunks, partitioned by ``scope``, a ``field=value`` key.

    Each row includes all filter fields of its chunk, so a query needs only the rows for its most selective filter.
    """

    def __init__(
        self, spark: SparkSession, folder: str, filters: Mapping[str, str] = FILTERS
    ):
        schema = ", ".join(
            f"{name} string" for name in ("scope", "id", *filters.values())
        )
        super().__init__(
            spark,
            f"{folder}/filters",
            schema,
            key="scope",
            fields=list(filters.values()),
        )
        self.filters = filters

    def _derive(self, chunks: DataFrame) -> DerivedRows:
        require_filterable(chunks, self.filters)
        return _explode_filter_scopes(chunks, self.filters), lambda: {
            "n_chunks": chunks.count()
        }

    def _derive_change(self, removed: DataFrame, added: DataFrame) -> DerivedRows:
        n_chunks = self.notes()["n_chunks"] - removed.count() + added.count()
        return _explode_filter_scopes(added, self.filters), lambda: {
            "n_chunks": n_chunks
        }


def _explode_terms(chunks: DataFrame) -> DataFrame:
    """Return one row per term occurrence, plus one ``MATCH_ALL_TERM`` row per chunk."""
    return (
        chunks.select("id", extract_terms(F.col("content")).alias("terms"))
        .withColumn("doc_len", F.size("terms"))
        .select(
            "id",
            "doc_len",
            F.explode(F.array_append("terms", MATCH_ALL_TERM)).alias("term"),
        )
    )


def count_terms(chunks: DataFrame) -> DataFrame:
    """Compute the postings of the chunks, including those for ``MATCH_ALL_TERM``."""
    postings = (
        _explode_terms(chunks)
        .groupBy("term", "id", "doc_len")
        .agg(F.count("*").cast("int").alias("tf"))
    )
    return postings.select("term", "id", "tf", "doc_len")


def scan_term_counts(index: DataFrame, queries: DataFrame) -> TermCounts:
    """Compute term counts for the queries in a single scan of an index that has no stored postings.

    There is one shuffle, with a row per matching chunk. The ``MATCH_ALL_TERM`` rows form a single group with a
    null id, which each task pre-aggregates into partial totals.
    """
    query_terms = queries.select(
        F.explode(
            F.array_append(extract_terms(F.col("query_text")), MATCH_ALL_TERM)
        ).alias("term")
    )
    occurrences = join_skewed(
        _explode_terms(repartition_if_small(index.select("id", "content"), "id")),
        query_terms,
        ["term"],
        "left_semi",
    )
    is_query_term = F.col("term") != MATCH_ALL_TERM
    groups = occurrences.groupBy(F.when(is_query_term, F.col("id")).alias("id")).agg(
        F.sort_array(F.collect_list(F.when(is_query_term, F.col("term")))).alias(
            "found"
        ),
        F.max("doc_len").alias("doc_len"),
        F.count_if(~is_query_term).alias("n_chunks"),
        F.sum(F.when(~is_query_term, F.col("doc_len"))).alias("total_length"),
    )

    # Metrics observed in a job's final stage count each partition once, even if tasks are retried.
    totals = Observation()
    sums = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("n_chunks", "total_length")
    )
    positions = F.sequence(F.lit(0), F.size("found"))
    run_bounds = F.filter(
        positions, lambda pos: ~F.get("found", pos).eqNullSafe(F.get("found", pos - 1))
    )
    tf_entries = F.transform(
        F.slice("bounds", 1, F.size("bounds") - 1),
        lambda start, i: F.struct(
            F.get("found", start), F.get("bounds", i + 1) - start
        ),
    )
    chunks = (
        groups.observe(totals, *sums)
        .filter(F.col("id").isNotNull())
        .withColumn("bounds", run_bounds)
        .select("id", "doc_len", F.map_from_entries(tf_entries).alias("tfs"))
        .checkpoint()
    )
    return TermCounts(chunks, **totals.get)


class PostingsTable(SearchTable):
    """Full-text search table: postings partitioned by term, with the index totals stored as metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, f"{folder}/postings", POSTINGS_SCHEMA, key="term", fields=["content"]
        )

    def totals(self) -> tuple[int, int]:
        """Return the number of chunks in the index and their total length in terms."""
        metadata = self.notes()
        return metadata["n_chunks"], metadata["total_length"]

    def term_counts(self, queries: DataFrame) -> TermCounts:
        """Load term counts for the queries, reading only the partitions for their terms."""
        totals = self.totals()
        postings = self.read(
            queries.select(F.explode(extract_terms(F.col("query_text"))).alias("term"))
        )
        tfs = F.map_from_entries(F.collect_list(F.struct("term", "tf")))
        return TermCounts(
            postings.groupBy("id", "doc_len").agg(tfs.alias("tfs")).checkpoint(),
            *totals,
        )

    def _derive(self, chunks: DataFrame) -> DerivedRows:
        totals = Observation()
        is_sentinel = F.col("term") == MATCH_ALL_TERM
        total_length = F.zeroifnull(F.sum(F.when(is_sentinel, F.col("doc_len")))).alias(
            "total_length"
        )
        n_chunks = F.count_if(is_sentinel).alias("n_chunks")
        n_bytes = chunks.agg(F.sum(F.octet_length("content"))).first()[0] or 0
        n_tasks = max(
            -(-n_bytes // _COUNTED_BYTES_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        postings = count_terms(chunks.repartition(n_tasks, "id")).observe(
            totals, n_chunks, total_length
        )
        return postings.filter(~is_sentinel), lambda: totals.get

    def _derive_change(self, removed: DataFrame, added: DataFrame) -> DerivedRows:
        removed_totals = removed.agg(
            F.count("*"), F.zeroifnull(F.sum(F.size(extract_terms(F.col("content")))))
        ).first()
        remaining_totals = dict(
            zip(
                ("n_chunks", "total_length"),
                map(operator.sub, self.totals(), removed_totals),
            )
        )
        postings, get_added_totals = self._derive(added)
        return postings, lambda: {
            name: total + get_added_totals()[name]
            for name, total in remaining_totals.items()
        }


def load_term_counts(
    index: Index, queries: DataFrame, postings_dir: str | None
) -> TermCounts:
    """Load term counts for the queries from ``postings_dir`` if given, otherwise by scanning the index's text."""
    if postings_dir is None:
        return scan_term_counts(index.read(), queries)
    postings = PostingsTable(queries.sparkSession, postings_dir)
    postings.follow(index)
    return postings.term_counts(queries)


def prepare_keyword_search(
    spark: SparkSession,
    data_dir: str,
    queries: DataFrame,
    index_dir: str | None,
    postings_dir: str | None,
) -> tuple[DataFrame, TermCounts]:
    """Return all rows of the index and the term counts for the queries."""
    index = open_index(spark, data_dir, index_dir)
    return index.read(), load_term_counts(index, queries, postings_dir)


def compute_query_weights(
    counts: TermCounts, queries: DataFrame, k: int = 1, carried: Sequence[str] = ()
) -> DataFrame:
    """Compute term ``weights`` and a score ``floor`` for each query that has a term in the index.

    Each weight has a ``term``, its ``idf`` and a ``ceiling``, the upper bound on its score contribution, and
    weights are sorted by descending ceiling. The floor is a strict lower bound on the query's k-th best score,
    based on the score that k chunks reach from a single term.
    """
    saturation = F.col("saturation")
    doc_freq = F.count("*")
    idf = F.log(1 + (counts.n_chunks - doc_freq + 0.5) / (doc_freq + 0.5))
    kth_saturation = F.coalesce(
        *(
            F.when(F.count_if(saturation >= level) >= k, level)
            for level in _SATURATION_LEVELS
        )
    )
    term_statistics = (
        counts.chunks.select("doc_len", F.explode("tfs").alias("term", "tf"))
        .withColumn("saturation", counts.saturation(F.col("tf")))
        .groupBy("term")
        .agg(
            idf.alias("idf"),
            (idf * F.max(saturation)).alias("ceiling"),
            (idf * kth_saturation).alias("floor"),
        )
    )
    query_terms = queries.select(
        "query_id",
        *carried,
        F.explode(F.array_distinct(extract_terms(F.col("query_text")))).alias("term"),
    )
    return (
        join_skewed(query_terms, term_statistics, ["term"])
        .groupBy("query_id", *carried)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("ceiling", "term", "idf")), asc=False
            ).alias("weights"),
            # The margin keeps chunks that would tie with the k-th hit after rounding.
            F.greatest(F.max("floor") - 2e-6, F.lit(0.0)).alias("floor"),
        )
    )


def find_keyword_hits(
    counts: TermCounts,
    queries: DataFrame,
    k: int,
    filtered_index: DataFrame | FilterTable | None = None,
) -> DataFrame:
    """Return the top ``k`` chunks per query, applying the query's filters if ``filtered_index`` is given.

    Uses MaxScore pruning (Turtle and Flood, 1995): a query's lowest-scoring terms, whose ceilings sum to no more
    than its floor, cannot produce a hit on their own. These are the common words, so a query is joined only to
    chunks that contain one of its other terms, and the result is still exact.
    """
    scope, _, satisfies_filters = _build_filter_conditions(FILTERS)
    has_filters = False
    if filtered_index is not None:
        query_scopes = checkpoint_and_measure(
            queries.select(scope.alias("scope")).dropna().distinct()
        )
        has_filters = query_scopes.n_rows > 0
        if isinstance(filtered_index, FilterTable):
            chunk_scopes = filtered_index.read(query_scopes.rows)
        else:
            require_filterable(filtered_index, FILTERS)
            chunk_scopes = join_skewed(
                _explode_filter_scopes(filtered_index, FILTERS),
                query_scopes,
                ["scope"],
                "left_semi",
            )

    weighted_queries = compute_query_weights(
        counts, queries, k, carried=list(FILTERS) if has_filters else ()
    )
    chunks, join_keys = counts.chunks, ["shared_term"]
    # Deduplicate: a chunk that matches several query terms is scored once, on the match with the highest ceiling.
    is_candidate = ~F.arrays_overlap(
        F.slice("weights.term", 1, F.col("n_stronger")), F.map_keys("tfs")
    )
    if has_filters:
        # A filtered query joins on both term and scope. The index-wide floor is not valid within a filter.
        weighted_queries = weighted_queries.withColumns(
            {
                "scope": F.coalesce(scope, F.lit("")),
                "floor": F.when(scope.isNull(), F.col("floor")).otherwise(0.0),
            }
        )
        scoped_chunks = chunks.join(chunk_scopes, "id")
        chunks = chunks.withColumn("scope", F.lit("")).unionByName(
            scoped_chunks, allowMissingColumns=True
        )
        join_keys.append("scope")
        is_candidate &= satisfies_filters

    remaining_ceilings = F.slice(
        "weights.ceiling", F.col("n_stronger") + 1, F.size("weights")
    )
    essential_terms = weighted_queries.select(
        "*", F.posexplode("weights.term").alias("n_stronger", "shared_term")
    ).filter(
        F.aggregate(remaining_ceilings, F.lit(0.0), lambda acc, ceiling: acc + ceiling)
        > F.col("floor")
    )
    # Partition the chunks by id so that summing their scores needs no further shuffle.
    n_partitions = max(
        counts.chunks.rdd.getNumPartitions(),
        queries.sparkSession.sparkContext.defaultParallelism,
    )
    n_partitions = max(
        n_partitions, -(-counts.chunks.count() // _SCORED_CHUNKS_PER_TASK)
    )
    chunk_terms = chunks.repartition(n_partitions, "id").withColumn(
        "shared_term", F.explode(F.map_keys("tfs"))
    )
    scored = counts.score(
        join_skewed(chunk_terms, essential_terms, join_keys).filter(is_candidate),
        "floor",
    )
    return select_top_hits(
        scored.filter(F.col("score") > F.col("floor")).drop("floor"), k
    )


def find_filtered_keyword_hits(
    index: Index, queries: DataFrame, k: int, postings_dir: str | None
) -> DataFrame:
    """Return the top ``k`` chunks matching each query's filters. Up-to-date search tables avoid reading index rows."""
    counts = load_term_counts(index, queries, postings_dir)
    if postings_dir is None:
        return find_keyword_hits(counts, queries, k, filtered_index=index.read())
    filter_table = FilterTable(queries.sparkSession, postings_dir)
    filter_table.follow(index)
    return find_keyword_hits(counts, queries, k, filtered_index=filter_table)


def fetch_by_key(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Fetch the retrievable fields of every chunk with a relevance label, and flag keys missing from the index."""
    index = open_index(spark, data_dir, index_dir)
    labels = spark.read.schema(RELEVANCE_LABELS_SCHEMA).parquet(
        f"{data_dir}/relevance_labels.parquet"
    )

    # An outer join cannot broadcast the keys, so the index is first filtered with a semi join, which can.
    keys = labels.select("id").distinct()
    matched_chunks = (
        index.read(keys=keys)
        .select(*TEXT_FIELDS)
        .join(broadcast_if_small(keys), "id", "left_semi")
    )
    fetched = keys.join(matched_chunks.withColumn("found", F.lit(True)), "id", "left")
    return fetched.select("id", F.isnotnull("found").alias("found"), *TEXT_FIELDS[1:])


def filter_index(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, str] = FILTERS,
    index_dir: str | None = None,
    postings_dir: str | None = None,
) -> DataFrame:
    """Select all chunks that satisfy each query's filters. Only filterable fields may be filtered on.

    Values are compared exactly, and a query without any filter selects nothing. The search table in
    ``postings_dir`` is used only for partition pruning, so even a broad filter shuffles no text.
    """
    index = open_index(spark, data_dir, index_dir)
    queries = spark.read.parquet(f"{data_dir}/search_queries.parquet")

    chunks = index.read()
    require_filterable(chunks, filters)
    query_key, chunk_keys, satisfies_filters = _build_filter_conditions(filters)
    scoped_queries = queries.select(
        "query_id", *filters, query_key.alias("scope")
    ).filter(F.col("scope").isNotNull())
    if postings_dir is not None:
        filter_table = FilterTable(spark, postings_dir, filters)
        filter_table.follow(index)
        chunks = index.read(keys=filter_table.read(scoped_queries))
    chunks = chunks.select(*TEXT_FIELDS, F.explode(chunk_keys).alias("scope"))
    return (
        join_skewed(chunks, scoped_queries, ["scope"])
        .filter(satisfies_filters)
        .select("query_id", *TEXT_FIELDS)
    )


def build_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Write the full-text search table and the index totals, and return the postings with document frequency ``df``.

    ``df`` is not stored: upserting a single chunk would change it in every posting of a common term.
    """
    table = PostingsTable(spark, output_dir or new_folder(spark, "postings"))
    table.follow(open_index(spark, data_dir, index_dir))
    postings = table.read()
    return join_skewed(
        postings, postings.groupBy("term").agg(F.count("*").alias("df")), ["term"]
    )


def fulltext_search(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    postings_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Rank the chunks by keyword relevance for each query, ignoring its filters.

    A chunk is a candidate if it shares a term with the query.
    """
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    return find_keyword_hits(
        load_term_counts(open_index(spark, data_dir, index_dir), queries, postings_dir),
        queries,
        k,
    )


def filtered_fulltext_search(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    index_dir: str | None = None,
    postings_dir: str | None = None,
) -> DataFrame:
    """Run a keyword search with each query's filters, and return the fields shown on a results page.

    Filters are applied before top-k selection, but scores are the same as in an unfiltered search.
    """
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    index = open_index(spark, data_dir, index_dir)
    hits = find_filtered_keyword_hits(index, queries, k, postings_dir).checkpoint()
    return skew_safe_lookup_join(hits, index.read(keys=hits), ["id"]).select(
        *hits.columns, *TEXT_FIELDS[1:]
    )


def search_with_context(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    index_dir: str | None = None,
    postings_dir: str | None = None,
) -> DataFrame:
    """Return each keyword hit as a passage, together with the previous and next chunks in its document.

    Neighbours are the indexed chunks with the next lower and higher offsets, even across a gap.
    """
    queries = spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(
        f"{data_dir}/search_queries.parquet"
    )
    index, counts = prepare_keyword_search(
        spark, data_dir, queries, index_dir, postings_dir
    )
    hits = find_keyword_hits(counts, queries, k).checkpoint()

    # A chunk whose id has no document ordinal is treated as its own document.
    document = F.coalesce(
        extract_doc_ordinal(F.col("id")), F.concat(F.lit("id "), "id")
    ).alias("document")
    chunks = index.select("id", document, "content")
    chunks = join_skewed(
        chunks, hits.select(document).distinct(), ["document"], "left_semi"
    )

    # Find neighbours by global row number to avoid skew: a window partitioned by document would process a
    # very large document in a single task.
    offset = extract_token_offset(F.col("id"))
    numbered_chunks = add_row_numbers(
        chunks.orderBy("document", F.length(offset), offset, "id"), "place"
    )
    step = F.col("step")
    context_positions = (
        skew_safe_lookup_join(
            hits, numbered_chunks.select("id", "document", "place"), ["id"]
        )
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .select(
            "query_id",
            "rank",
            "document",
            "step",
            (F.col("place") + step).alias("place"),
        )
    )
    context_chunks = skew_safe_lookup_join(
        context_positions, numbered_chunks, ["document", "place"]
    )

    def get_value_at(target_step: int, column: str) -> Column:
        return F.max(F.when(step == target_step, F.col(column)))

    return context_chunks.groupBy("query_id", "rank").agg(
        get_value_at(0, "id").alias("id"),
        get_value_at(-1, "id").alias("previous_id"),
        get_value_at(1, "id").alias("next_id"),
        F.concat_ws(
            "",
            get_value_at(-1, "content"),
            get_value_at(0, "content"),
            get_value_at(1, "content"),
        ).alias("passage"),
    )

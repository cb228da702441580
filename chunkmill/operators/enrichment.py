"""Finding a company's shareholders in search hits, and attaching them and other attributes to its rows."""

from __future__ import annotations

import ast
import warnings
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from chunkmill.cluster import (
    in_portions,
    join_skewed,
    checkpoint_and_measure,
    new_folder,
    small_arrow_batches,
    repartition_if_small,
)
from chunkmill.functions.text import SPACE, name_key, valid_or_null
from chunkmill.schema import (
    NOT_FOUND,
    SEARCH_RESULTS_SCHEMA,
    SHAREHOLDER_RESULTS_SCHEMA,
)

# A mention: the French word for shareholder, a space, an optional separator, then the captured name.
MENTION_PATTERN = rf"(?iu)actionnaires? [-:–]?{SPACE}?([a-z0-9,.() ]+)"


class LookupColumns(NamedTuple):
    """Where a lookup table keeps its values and its company name, and the text for a company without any."""

    values: Sequence[str]
    key: str = "name"
    default: str = NOT_FOUND


@F.arrow_udf(ArrayType(StringType()))
def snippets(results: pa.Array) -> pa.Array:
    """The ``snippet`` of each hit in a Python-literal list of dicts; none if any of the cell is unsound.

    Python literals are not JSON (``None``, tuples, other escapes), so Python has to read them. They are
    never executed.
    """
    with warnings.catch_warnings(action="ignore"):
        found = (
            map(_parse_snippets, cells.to_pylist()) for cells in in_portions(results)
        )
        return pa.concat_arrays(
            [pa.array(texts, pa.list_(pa.string())) for texts in found]
        )


def _parse_snippets(cell: str | None) -> list[str]:
    try:
        hits = ast.literal_eval((cell or "").rstrip())
    except (
        ValueError,
        TypeError,
        SyntaxError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return []
    if not isinstance(hits, (list, tuple)):
        return []
    texts = [hit.get("snippet", "") if isinstance(hit, dict) else None for hit in hits]
    if not all(isinstance(text, str) for text in texts):
        return []
    # Escapes can spell surrogates, which UTF-8 cannot hold: pairs are joined and lone ones replaced.
    return [
        text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
        for text in texts
    ]


def mentions(snippet: Column) -> Column:
    """Every mention in a snippet, in order. A name that starts with an accent gives the mention ''."""
    return F.transform(
        F.regexp_extract_all(snippet, F.lit(MENTION_PATTERN), 1),
        lambda name: F.trim(name),
    )


def mentioned_names(results: Column) -> Column:
    """The distinct mentions in all hits of a lookup cell, sorted."""
    return F.sort_array(
        F.array_distinct(F.flatten(F.transform(snippets(results), mentions)))
    )


def with_shareholders(lookup_rows: DataFrame) -> DataFrame:
    """Add the distinct ``mentions`` of each row's ``results``, and ``actionnaires``, the text to index."""
    listed = F.when(F.size("mentions") > 0, F.array_join("mentions", "; ")).otherwise(
        NOT_FOUND
    )
    return lookup_rows.withColumn(
        "mentions", mentioned_names(F.col("results"))
    ).withColumn("actionnaires", listed)


def get_latest_per_company(
    lookup_rows: DataFrame,
    values: Sequence[str],
    order: Sequence[str] = ("row_id",),
    key: str = "name",
) -> DataFrame:
    """Per ``name_key``, the ``values`` of its last row in ``order``, and its number of rows as ``n_rows``.

    Each task picks its own winners before the shuffle, so a company with very many rows costs little.
    """
    return (
        lookup_rows.filter(F.col(key).isNotNull())
        .groupBy(name_key(F.col(key)).alias("name_key"))
        .agg(
            F.max_by(F.struct(*values), F.struct(*order)).alias("last"),
            F.count("*").alias("n_rows"),
        )
        .select("name_key", "last.*", "n_rows")
    )


def build_shareholder_lookup(
    lookup_rows: DataFrame, order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """``name_key`` and ``actionnaires``. Only each company's last row is parsed, as only that one counts."""
    last_rows = get_latest_per_company(lookup_rows, ["results"], order)
    return with_shareholders(last_rows).select("name_key", "actionnaires")


def build_attribute_lookup(
    attribute_rows: DataFrame, values: Sequence[str], key: str = "name"
) -> DataFrame:
    """``name_key`` and the valid ``values`` of each company's last row. Earlier rows never fill a gap."""
    last_rows = get_latest_per_company(attribute_rows, values, key=key)
    return last_rows.select(
        "name_key", *(valid_or_null(F.col(value)).alias(value) for value in values)
    )


def enrich(
    sources: DataFrame, lookup: DataFrame, key: str = "name", default: str = NOT_FOUND
) -> DataFrame:
    """Give each source the lookup's values for the company in ``key``, or ``default`` where there are none.

    A source with a ``filename`` is a whole file and about no one company, so its values stay null.
    """
    is_row = (
        F.col("filename").isNull() if "filename" in sources.columns else F.lit(True)
    )
    values = {
        name: F.when(is_row, F.coalesce(name, F.lit(default)))
        for name in lookup.columns
        if name != "name_key"
    }
    keyed = sources.withColumn("name_key", name_key(F.col(key)))
    with small_arrow_batches(lookup.sparkSession):
        parsed = checkpoint_and_measure(lookup)
    return (
        join_skewed(keyed, parsed, ["name_key"], "left")
        .withColumns(values)
        .drop("name_key")
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a company name to its lookup key, and count its rows on both sides.

    Accents and inner spaces stay in the key, so this shows which spellings will miss each other.
    """
    sources = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )
    is_source = F.col("is_source")
    return (
        sources.select("name", F.lit(True).alias("is_source"))
        .union(lookup_rows.select("name", F.lit(False)))
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_if(is_source).alias("n_source_rows"),
            F.count_if(~is_source).alias("n_lookup_rows"),
        )
        .select(
            "name",
            name_key(F.col("name")).alias("name_key"),
            "n_source_rows",
            "n_lookup_rows",
        )
    )


def parse_result_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the snippets from the lookup cells, one row per search hit."""
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )
    hits = F.posexplode(snippets("results")).alias("item_no", "snippet")
    return repartition_if_small(lookup_rows, "row_id").select("row_id", hits)


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every shareholder mention in the lookup snippets, repeats included."""
    matches = F.posexplode(mentions(F.col("snippet"))).alias("match_no", "mention")
    return parse_result_snippets(spark, data_dir).select("row_id", "item_no", matches)


def distinct_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each lookup row to one string of its distinct shareholders."""
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )
    parsed = with_shareholders(repartition_if_small(lookup_rows, "row_id"))
    return parsed.select(
        "row_id", "actionnaires", F.size("mentions").alias("n_mentions")
    )


def lookup_last_wins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the shareholder lookup. A company's last row wins, even if it names nobody."""
    output_dir = output_dir or new_folder(spark, "lookup")
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )
    last_rows = get_latest_per_company(lookup_rows, ["results", "row_id"])
    lookup = with_shareholders(last_rows).select(
        "name_key", "actionnaires", "row_id", "n_rows"
    )
    lookup.write.parquet(f"{output_dir}/shareholders", mode="overwrite")
    return spark.read.schema(lookup.schema).parquet(f"{output_dir}/shareholders")


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the company's shareholders to every source row, and tell whether the lookup knew it.

    A null name never matches. The lookup has one row per company, so no source row is multiplied.
    """
    sources = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )
    lookup = build_shareholder_lookup(lookup_rows).withColumn("matched", F.lit(True))
    keyed = sources.select("row_id", name_key(F.col("name")).alias("name_key"))
    return (
        join_skewed(keyed, lookup, ["name_key"], "left")
        .fillna({"matched": False, "actionnaires": NOT_FOUND})
        .select("row_id", "name_key", "matched", "actionnaires")
    )


def enrich_company_attributes(
    spark: SparkSession,
    data_dir: str,
    shareholders: LookupColumns = LookupColumns(["results"]),
    attributes: LookupColumns = LookupColumns(["category", "legal_status"]),
) -> DataFrame:
    """Attach each source row's shareholders and, from a second lookup, further attributes of its company.

    A company's attributes all come from its last row, and an invalid one gives the lookup's default.
    """
    sources = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    hit_rows = spark.read.parquet(f"{data_dir}/shareholder_results.parquet")
    attribute_rows = spark.read.parquet(f"{data_dir}/company_attributes.parquet")

    hit_rows = hit_rows.select("row_id", shareholders.key, *shareholders.values).toDF(
        "row_id", "name", "results"
    )
    # The two lookups are joined first, so that the much larger source table goes through one join only.
    companies = build_shareholder_lookup(hit_rows).join(
        build_attribute_lookup(attribute_rows, attributes.values, attributes.key),
        "name_key",
        "full",
    )
    keyed = sources.select("row_id", name_key(F.col("name")).alias("name_key"))
    return (
        join_skewed(keyed, companies, ["name_key"], "left")
        .fillna(shareholders.default, subset="actionnaires")
        .fillna(attributes.default, subset=list(attributes.values))
        .select("row_id", "actionnaires", *attributes.values)
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell per company in the corpus whether shareholders were found and, if not, why.

    The outcome 'overwritten' marks the costly case: an earlier lookup row named shareholders, but the last
    one, which counts, did not.
    """
    sources = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )
    is_named = F.col("name").isNotNull()
    company = name_key(F.col("name")).alias("name_key")

    in_corpus = (
        sources.filter(is_named)
        .groupBy(company)
        .agg(F.count("*").alias("n_source_rows"))
    )
    in_lookup = (
        repartition_if_small(lookup_rows.filter(is_named), "row_id")
        .withColumn(
            "informative",
            F.exists(mentioned_names(F.col("results")), lambda name: name != ""),
        )
        .groupBy(company)
        .agg(
            F.count("*").alias("n_lookup_rows"),
            F.max_by("informative", "row_id").alias("last_is_informative"),
            F.bool_or("informative").alias("any_is_informative"),
        )
    )
    outcome = (
        F.when(F.col("n_lookup_rows").isNull(), "not_listed")
        .when(F.col("last_is_informative"), "found")
        .when(F.col("any_is_informative"), "overwritten")
        .otherwise("no_mention")
    )
    return in_corpus.join(in_lookup, "name_key", "left").select(
        "name_key",
        "n_source_rows",
        F.zeroifnull("n_lookup_rows").alias("n_lookup_rows"),
        outcome.alias("outcome"),
    )


def companies_by_shareholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies and source rows that each mention reaches; false captures stand out by size.

    Only each company's last lookup row is used, as in the enrichment itself.
    """
    sources = spark.read.schema(SEARCH_RESULTS_SCHEMA).parquet(
        f"{data_dir}/search_results.parquet"
    )
    lookup_rows = spark.read.schema(SHAREHOLDER_RESULTS_SCHEMA).parquet(
        f"{data_dir}/shareholder_results.parquet"
    )

    rows_per_company = sources.groupBy(
        name_key(F.col("name")).alias("name_key")
    ).count()
    names = F.array_remove(mentioned_names(F.col("results")), "")
    return (
        get_latest_per_company(lookup_rows, ["results"])
        .select("name_key", F.explode(names).alias("mention"))
        .join(rows_per_company, "name_key", "left")
        .groupBy("mention")
        .agg(
            F.count("*").alias("n_companies"),
            F.sum(F.zeroifnull("count")).alias("n_source_rows"),
            F.min("name_key").alias("first_company"),
        )
    )

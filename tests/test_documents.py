"""Tests for document cleaning, enrichment, union and ordinal assignment."""

import html
import random
from html.entities import html5

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chunkmill.functions.text import WHITESPACE, collapse_whitespace, visible_text
from chunkmill.operators import documents, enrichment
from tests.plain import page_text, clean_cell
from tests.tables import hits, get_query_plan

PAGES = {
    "<p>a</p><p>b</p>": "ab",
    '<p>a</p title=">">b': "ab",
    "a<style>x</style title='>'>b</>c</ d>e": "abce",
    "a&nbsp;&amp;&nbsp;b": "a & b",
    "&lt;b&gt;x": "<b>x",
    "&amp;lt;": "&lt;",
    "&am<b>p;": "&amp;",
    '<script>var t="</p>";</script>x<!-- ad -->': "x",
    "<SCRIPT>a</Script >b<style>never closed": "b",
    "<scripture>a</scripture>": "a",
    "1 < 2 <3 <é>": "1 < 2 <3 <é>",
    "<a title=\"a>b\" alt='>'>x</a>": "x",
    "<!DOCTYPE html><?xml v?><title>T</title><nav>N</nav>": "TN",
    "<![CDATA[a<b>&amp;]]>c": "a<b>&amp;c",
    "a<div cla": "a<div cla",
    "a<!-- <b> open": "a<!-- <b> open",
    "x <y &amp; z": "x <y & z",
    "&#39;&#x1F642;&#XE9&#150;&#0000065;": "'🙂é–A",
    "&#0;&#xD800;&#x110000;&#99999999999;": "\N{REPLACEMENT CHARACTER}" * 4,
    "&notit; &copy2 R&D &#; &#x; &unknown; &": "¬it; ©2 R&D &#; &#x; &unknown; &",
}
MENTIONS = {
    "Actionnaires : Alpha SA, Beta (20%)": "Alpha SA, Beta (20",
    "ACTIONNAIRE - Gamma; actionnaire – Delta": "Delta; Gamma",
    "actionnaires: Alpha": "Non trouvé",
    "actionnaire : Société X": "Soci",
    "actionnaire : Éric": "",
    "actionnaire : Éric; actionnaire : Alpha": "; Alpha",
    "les actionnaires ont voté": "ont vot",
}


def evaluate(spark, column_func, texts):
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return dict(df.select("text", column_func(F.col("text")).alias("result")).collect())


@pytest.mark.parametrize(
    "job",
    [
        documents.valid_values,
        documents.html_to_text,
        documents.normalize_whitespace,
        documents.assemble_content,
        documents.project_metadata,
        documents.drop_empty_documents,
        documents.prepare_csv_documents,
        documents.union_documents,
        documents.document_ordinal,
        documents.read_documents,
        enrichment.normalize_key,
        enrichment.parse_result_snippets,
        enrichment.extract_mentions,
        enrichment.distinct_mentions,
        enrichment.lookup_last_wins,
        enrichment.enrich_lookup,
        enrichment.enrich_company_attributes,
        enrichment.enrichment_coverage,
        enrichment.companies_by_shareholder,
    ],
)
def test_edge_case_rows(check_on_odd_rows, job):
    check_on_odd_rows(job)


@pytest.mark.parametrize("job", [enrichment.enrich_lookup, documents.union_documents])
def test_lookup_join_without_broadcast(check_on_odd_rows, no_broadcasts, job):
    check_on_odd_rows(job)


def test_html_examples(spark):
    assert evaluate(spark, visible_text, PAGES) == PAGES


def test_decodes_all_named_character_references(spark):
    pages = [f"[&{name}x]" for name in html5]
    assert evaluate(spark, visible_text, pages) == {
        page: " ".join(html.unescape(page).split()) for page in pages
    }


def test_random_html_extraction_matches_standard_parser(spark):
    rng = random.Random(0)
    fragments = [
        "<p>",
        "</p>",
        "<BR/>",
        "<a b='>' c=d>",
        "<script>a<b</script>",
        "<!-- > -->",
        "<!x>",
        "<?x>",
        "< ",
        ">",
    ]
    fragments += ["&amp;", "&lt", "&#233;", "& ", "é", "a", " ", "\xa0", "\n", '"']
    pages = {"".join(rng.choices(fragments, k=n % 12)) for n in range(3000)}
    assert evaluate(spark, visible_text, pages) == {
        page: page_text(page) for page in pages
    }


def test_large_pages_avoid_stack_overflow_and_quadratic_time(spark):
    pages = {
        "<b>" * 200_000: "",
        "<a " + "b='c' " * 100_000 + ">": "",
        "<!--" + "- " * 200_000 + "-->": "",
    }
    pages |= {
        unclosed: unclosed
        for unclosed in ("<a" * 200_000, "<!--" * 100_000, "<![CDATA[" * 50_000)
    }
    assert evaluate(spark, visible_text, pages) == pages


def test_whitespace_matches_python_definition(spark):
    text = "x".join(map(chr, [*range(0x3100), 0xFEFF]))
    assert len(WHITESPACE) == 29
    assert evaluate(spark, collapse_whitespace, [text, WHITESPACE]) == {
        text: " ".join(text.split()),
        WHITESPACE: "",
    }


def test_mention_examples(spark):
    df = spark.createDataFrame(
        pa.table({"snippet": list(MENTIONS), "results": list(map(hits, MENTIONS))})
    )
    assert (
        dict(
            enrichment.with_shareholders(df).select("snippet", "actionnaires").collect()
        )
        == MENTIONS
    )


def test_snippet_parsing_never_executes_input_or_raises(spark, tmp_path):
    # Synthetic malicious inputs for this test.
    payloads = [
        f"[open('{tmp_path}/made', 'w')]",
        "[" * 5000,
        "[{[]: 1}]",
        "\x00",
        "-" * 100_000 + "1",
    ]
    assert evaluate(spark, enrichment.snippets, payloads) == dict.fromkeys(payloads, [])
    assert not (tmp_path / "made").exists()


def test_content_fields_are_configurable(spark, odd_dir):
    content_df = documents.assemble_content(
        spark, odd_dir, fields=["page_language", "search_result_title", "name"]
    )
    assert "fr\n\nAcme" in {row.content for row in content_df.collect()}


def test_each_lookup_has_its_own_columns_and_default(spark, odd_dir):
    shareholders = enrichment.LookupColumns(["results"], default="nobody")
    attributes = enrichment.LookupColumns(["legal_status"], default="unknown")
    enriched_df = enrichment.enrich_company_attributes(
        spark, odd_dir, shareholders, attributes
    ).drop("row_id")
    assert {("nobody", "Closed"), ("Soci", "unknown")} <= set(enriched_df.collect())


def test_empty_document_filter_does_not_duplicate_html_cleaning(spark, odd_dir):
    assert (
        get_query_plan(documents.union_documents(spark, odd_dir)).count("(?i:script")
        == 1
    )


def test_approx_profile_is_within_tolerance_of_exact_stats(spark, sample_dir, sample):
    languages = {
        row["row_id"]: row["page_language"] or "" for row in sample.project_metadata()
    }
    profile = documents.approx_corpus_profile(spark, sample_dir).collect()
    assert sorted(stats.page_language for stats in profile) == sorted(
        set(languages.values())
    )
    for stats in profile:
        rows = [
            row
            for row in sample.table("search_results")
            if languages[row["row_id"]] == stats.page_language
        ]
        companies = {
            row["name"].strip().upper() for row in rows if row["name"] is not None
        }
        links = {clean_cell(row["search_result_link"]) for row in rows}
        sizes = sorted(
            len(row["page_content"].encode())
            for row in rows
            if row["page_content"] is not None
        )
        assert stats.n_rows == len(rows)
        assert (stats.n_companies, stats.n_links) == pytest.approx(
            (len(companies), len(links - {None})), rel=0.05
        )
        for quantile, estimate in ((0.5, stats.median_bytes), (0.95, stats.p95_bytes)):
            allowed_sizes = [
                size
                for n, size in enumerate(sizes)
                if abs(n - quantile * len(sizes)) <= 0.01 * len(sizes) + 1
            ]
            assert estimate in (allowed_sizes or [None])

"""Tests for rank fusion, reranking, trained models and retrieval evaluation."""

import json

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from chunkmill.operators import ranking
from chunkmill.operators.embedding import EmbeddingConfig
from chunkmill.operators.vector_search import text_vector_search
from chunkmill.remote import Quota, RetryPolicy
from tests import plain
from tests.tables import (
    add_rows,
    assert_rows_equal,
    make_edge_case_tables,
    collect_rows,
)


def rescore_rows(rows, scores, decimals=6):
    return [
        row
        | {"score": round(scores.get(row["query_id"], {}).get(row["id"], 0), decimals)}
        for row in rows
    ]


def get_sorted_grades(rows):
    return sorted(((row["query_id"], row["id"]), row["grade"]) for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        ranking.hybrid_search,
        ranking.semantic_rerank,
        ranking.rerank_with_hosted_model,
        ranking.evaluate_retrieval,
    ],
)
def test_handles_edge_case_rows(check_on_odd_rows, job):
    check_on_odd_rows(job)


def test_semantic_rerank_without_broadcast_joins(check_on_odd_rows, no_broadcasts):
    check_on_odd_rows(ranking.semantic_rerank)


def test_semantic_rerank_accepts_column_as_scorer(spark, odd_dir):
    hits = ranking.semantic_rerank(
        spark, odd_dir, scorer=F.col("keyword_score")
    ).collect()
    assert hits and all(hit.rank == hit.keyword_rank for hit in hits)


def test_corpus_embedder_outperforms_hashing_and_supports_search(
    spark, sample_dir, sample, output_dir
):
    scored_rows = collect_rows(
        ranking.train_corpus_embedder(spark, sample_dir, output_dir)
    )
    assert get_sorted_grades(scored_rows) == sorted(sample.grades.items())
    learned_agreement, n_comparisons = plain.agreement(scored_rows)
    hashing_agreement, _ = plain.agreement(
        rescore_rows(scored_rows, sample.text_scores)
    )
    assert n_comparisons >= 1000 and learned_agreement > hashing_agreement

    embedder = ranking.CorpusEmbedder.load(spark, f"{output_dir}/model")
    top_row = max(scored_rows, key=lambda row: row["score"])
    query_text = next(
        query["query_text"]
        for query in sample.queries
        if query["query_id"] == top_row["query_id"]
    )
    query_vector, chunk_vector = embedder(
        [query_text.lower(), sample.by_id[top_row["id"]]["content"]]
    )
    assert query_vector @ chunk_vector == pytest.approx(top_row["score"], abs=1e-5)
    assert (
        text_vector_search(
            spark, sample_dir, embedding=EmbeddingConfig(embedder)
        ).count()
        > 1000
    )


def test_corpus_embedder_scores_zero_for_text_without_tokens(spark, odd_dir, odd):
    scored_rows = collect_rows(ranking.train_corpus_embedder(spark, odd_dir))
    assert get_sorted_grades(scored_rows) == sorted(odd.grades.items())
    assert all(-1 <= row["score"] <= 1 for row in scored_rows)
    assert {
        row["score"]
        for row in scored_rows
        if row["query_id"] <= 1 or row["id"] == "doc_1_0"
    } == {0}


def test_corpus_embedder_retains_rare_terms_in_large_vocabulary(spark, tmp_path):
    common_texts = [
        " ".join(f"w{n}" for n in range(start, start + 600))
        for start in range(0, 60_000, 600)
    ]
    data_dir = add_rows(
        tmp_path,
        index_chunks=[
            {"id": str(n), "content": text}
            for n, text in enumerate(["Zyxel Zorglub", *common_texts, *common_texts])
        ],
        search_queries=[{"query_id": 0, "query_text": "zyxel zorglub"}],
        relevance_labels=[{"query_id": 0, "id": "0", "grade": 3}],
    )
    assert ranking.train_corpus_embedder(spark, data_dir).first().score == 1


def test_hosted_reranker_sends_content_as_title_with_task_limit_and_retries(
    spark, odd_dir, odd, tmp_path, configure
):
    request_log, n_calls = tmp_path / "requests", [0]

    def flaky_service(request):
        n_calls[0] += 1
        if n_calls[0] % 3:
            raise TimeoutError
        with request_log.open("a") as log_file:
            log_file.write(
                json.dumps([TaskContext.get().taskAttemptId(), request["model"]]) + "\n"
            )
        assert all(
            document["title"] == document["text"] for document in request["documents"]
        )
        return {"results": ranking.offline_ranking_service(request)["results"][::-1]}

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    limits = {
        "quota": Quota(n_tasks=2),
        "retry": RetryPolicy(sleep=lambda seconds: None),
    }
    hits_df = ranking.rerank_with_hosted_model(
        spark, odd_dir, service=flaky_service, model="mine", **limits
    )
    assert_rows_equal(hits_df.drop("model"), odd.semantic_rerank())
    task_ids, models = map(
        set, zip(*map(json.loads, request_log.read_text().splitlines()))
    )
    assert len(task_ids) <= 2 and models == {"mine"}


def test_learned_scorer_outperforms_keyword_search_on_held_out_queries(
    spark, sample_dir, sample, output_dir
):
    scored_rows = collect_rows(ranking.train_reranker(spark, sample_dir, output_dir))
    assert get_sorted_grades(scored_rows) == sorted(sample.grades.items())
    learned_metrics = plain.agreement(scored_rows)
    keyword_metrics = plain.agreement(
        rescore_rows(scored_rows, sample.keyword_scores, 4)
    )
    assert learned_metrics[0] > keyword_metrics[0]

    report_rows = spark.read.parquet(f"{output_dir}/agreement").collect()
    report = {row.method: (row.agreement, row.n_comparisons) for row in report_rows}
    assert report == {
        "learned": pytest.approx(learned_metrics, abs=0.002),
        "fulltext": pytest.approx(keyword_metrics),
    }
    reranked_df = ranking.semantic_rerank(
        spark,
        sample_dir,
        scorer=ranking.load_learned_scorer(spark, f"{output_dir}/model"),
    )
    assert len(reranked_df.dropna().collect()) == len(sample.fulltext_search())


def test_cross_validation_has_no_label_leakage(spark, odd_dir, odd, tmp_path):
    tables = make_edge_case_tables()
    for label in tables["relevance_labels"]:
        if label["query_id"] % 5 == 3 and label["grade"] is not None:
            label["grade"] = 3 - label["grade"]
    before = collect_rows(ranking.train_reranker(spark, odd_dir))
    after = collect_rows(ranking.train_reranker(spark, add_rows(tmp_path, **tables)))
    assert get_sorted_grades(before) == sorted(odd.grades.items())
    assert all(
        row["fold"] == row["query_id"] % 5 and np.isfinite(row["score"])
        for row in before
    )

    scores = {(row["query_id"], row["id"]): row["score"] for row in before}
    assert {
        row["fold"]
        for row in after
        if row["score"] != scores[row["query_id"], row["id"]]
    } == {0, 1, 2, 4}

"""Tests for embedders, their batching, retries and rate limits, and the embedding jobs."""

import io
import json
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import TaskContext

from chunkmill.operators import embedding
from chunkmill.operators.embedding import (
    EmbeddingConfig,
    HashingEmbedder,
    HostedEmbedder,
    offline_embedding_service,
)
from chunkmill.remote import Endpoint, Quota, RetryPolicy
from tests import plain
from tests.tables import assert_rows_equal, make_text


@pytest.mark.parametrize(
    "job",
    [
        embedding.embed_chunks,
        embedding.embedding_batch_tokens,
        embedding.reuse_embeddings,
    ],
)
def test_edge_case_rows(check_on_odd_rows, job):
    check_on_odd_rows(job)


def test_reuse_without_broadcast_partitions_missing_rows_separately(
    spark, check_on_odd_rows, no_broadcasts, output_dir
):
    check_on_odd_rows(embedding.reuse_embeddings, output_dir=output_dir)
    assert [
        row.id
        for row in spark.read.parquet(f"{output_dir}/uploads/origin=missing").collect()
    ] == [" "]


def test_backfill_rerun_embeds_nothing(
    spark, check_on_odd_rows, odd_dir, odd, output_dir
):
    class FailingEmbedder(HashingEmbedder):
        def __call__(self, texts):
            raise ConnectionError

    check_on_odd_rows(embedding.backfill_embeddings, output_dir=output_dir)
    rerun_df = embedding.backfill_embeddings(
        spark,
        odd_dir,
        output_dir,
        EmbeddingConfig(FailingEmbedder(), retry=RetryPolicy(1)),
    )
    assert_rows_equal(
        rerun_df, [row | {"filled": False} for row in odd.backfill_embeddings()]
    )


def test_hosted_job_embeds_all_non_empty_chunks(spark, odd_dir, odd):
    actual_by_id = {
        row.id: row
        for row in embedding.embed_with_hosted_model(spark, odd_dir).collect()
    }
    assert len(actual_by_id) == len(odd.index)
    for row in odd.index:
        text = row["content"]
        if text and " " not in text and len(plain.byte_pairs(text)) > 8191:
            # A single word over the token limit must be split in half to be embedded.
            text = f"{text[: len(text) // 2]} {text[len(text) // 2 :]}"
        assert actual_by_id[row["id"]].embedding_l1 == pytest.approx(
            plain.l1_norm(plain.hashed(text)) if text else None
        )


def test_quota_limits_task_count_and_failed_calls_are_retried(
    spark, odd_dir, odd, tmp_path, configure
):
    log_path, n_calls = tmp_path / "calls", [0]

    def flaky_service(request):
        n_calls[0] += 1
        if n_calls[0] % 2:
            raise TimeoutError
        with log_path.open("a") as log_file:
            log_file.write(
                f"{TaskContext.get().taskAttemptId()} {sum(map(len, request['input']))}\n"
            )
        return offline_embedding_service(request)

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    embedder = HostedEmbedder(flaky_service, "mine", quota=Quota(n_tasks=2))
    embedding.embed_with_hosted_model(
        spark, odd_dir, embedder=embedder, retry=RetryPolicy(sleep=lambda seconds: None)
    )
    task_ids, n_characters = np.loadtxt(log_path, int, ndmin=2).T
    assert len(set(task_ids)) <= 2
    assert n_characters.sum() == sum(
        map(len, {row["content"] or "" for row in odd.index})
    )


def test_rate_limited_quota_requires_task_count():
    with pytest.raises(ValueError, match="number of tasks"):
        Quota(None, requests_per_minute=60)


def test_batches_are_limited_to_250_texts_without_changing_results():
    embedder = Mock(side_effect=HashingEmbedder(), dimensions=1536)
    texts = [None, "", *(f"Word{n} and {n % 7}" for n in range(501))]
    assert np.allclose(
        EmbeddingConfig(embedder).vectors(texts), list(map(plain.hashed, texts))
    )
    assert [len(call.args[0]) for call in embedder.call_args_list] == [250, 250, 1]


def test_retries_five_failures_with_exponential_backoff():
    delays = []
    embedder = Mock(side_effect=[TimeoutError] * 5 + [[[1, 2]]], dimensions=2)
    assert EmbeddingConfig(embedder, retry=RetryPolicy(sleep=delays.append)).vectors(
        ["a"]
    ).tolist() == [[1, 2]]
    assert all(
        base <= delay <= 1.5 * base
        for delay, base in zip(delays, [5, 10, 20, 40, 80], strict=True)
    )


@pytest.mark.parametrize("answer", [[[1, 2]], [[1], [2]], [[1, 2], [3, np.nan]]])
def test_invalid_response_raises_after_six_attempts(answer):
    embedder = Mock(return_value=answer, dimensions=2)
    with pytest.raises(ValueError, match="the embedder returned"):
        EmbeddingConfig(embedder, retry=RetryPolicy(sleep=Mock())).vectors(["a", "b"])
    assert embedder.call_count == 6


def test_text_over_token_limit_is_embedded_without_truncation():
    service = Mock(
        side_effect=lambda request: {
            "data": offline_embedding_service(request)["data"][::-1]
        }
    )
    text = f"{make_text(100, 'first')} {make_text(100, 'last')}"
    short_vector, long_vector = HostedEmbedder(
        service, "model", max_tokens=30, max_inputs=4
    )(["short", text])

    requests = [call.args[0]["input"] for call in service.call_args_list]
    sent_parts = [part for request in requests for part in request]
    assert "".join(sent_parts) == "short" + text
    assert (
        max(map(len, requests)) == 4
        and max(len(plain.byte_pairs(part)) for part in sent_parts) <= 30
    )
    assert (
        np.array_equal(short_vector, plain.hashed("short"))
        and long_vector @ plain.hashed(text) > 0.99
    )


def test_stricter_rate_limit_is_shared_across_tasks():
    delays = []
    quota = Quota(
        requests_per_minute=120, tokens_per_minute=6000, n_tasks=4, sleep=delays.append
    )
    for n_tokens in (1, 1000):
        with quota.request(n_tokens):
            pass
    assert delays == pytest.approx([2, 40], abs=0.5)


def test_endpoint_posts_json_with_api_key_from_environment(monkeypatch):
    # The URL and API key are dummy values, and no request is sent.
    mock_urlopen = Mock(return_value=io.BytesIO(b'{"ok": true}'))
    monkeypatch.setattr("urllib.request.urlopen", mock_urlopen)
    monkeypatch.setenv("MODEL_KEY", "not-a-key")
    assert Endpoint("https://models.example/embed", "MODEL_KEY")({"input": ["é"]}) == {
        "ok": True
    }
    request = mock_urlopen.call_args.args[0]
    assert (json.loads(request.data), request.get_header("Authorization")) == (
        {"input": ["é"]},
        "Bearer not-a-key",
    )

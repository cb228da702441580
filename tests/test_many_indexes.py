"""Tests for merging runs into one index, multi-index search and safeguards against invalid loads."""

import json
from dataclasses import dataclass

import pytest

from chunkmill.operators.chunking import WordTokenizer
from chunkmill.operators.embedding import EmbeddingConfig, HashingEmbedder
from chunkmill.operators.indexing import LoadRejectedError
from chunkmill.plans import many_indexes, settings
from chunkmill.plans.ingest import reload_json_snapshot
from chunkmill.plans.live_index import search_stored_index, sync_corpus_to_index
from chunkmill.plans.many_indexes import (
    PrecomputedEmbedder,
    merge_runs,
    read_merged_ids,
    search_indexes,
)
from chunkmill.schema import INDEX, SEARCH_QUERIES_SCHEMA, get_embedding_model
from chunkmill.sources.files import PART_SIZE_SETTING
from chunkmill.sources.keyed_table import KeyedTable
from tests.tables import make_text, write_files


@dataclass(frozen=True)
class RenamedEmbedder(HashingEmbedder):
    """Fake embedder with the same dimensions as ``HashingEmbedder`` but a different model name."""

    model = "renamed"


def make_index(spark, path, ids, schema=INDEX):
    index = KeyedTable(spark, str(path), schema)
    index.replace(
        spark.createDataFrame(
            [(key, "word") for key in ids], "id string, content string"
        )
    )
    return index


def make_snapshot_json(*ids):
    return json.dumps(
        [{"id": key, "content": f"text {n}"} for n, key in enumerate(ids)]
    )


def make_queries_df(spark, text):
    return spark.createDataFrame(
        [{"query_id": 0, "query_text": text}], SEARCH_QUERIES_SCHEMA
    )


@pytest.mark.parametrize(
    "job", [many_indexes.merge_runs_into_index, many_indexes.search_across_indexes]
)
def test_jobs_are_idempotent_on_edge_case_rows(
    spark, check_on_odd_rows, output_dir, job
):
    for _ in range(2):
        check_on_odd_rows(job, output_dir=output_dir)


@pytest.mark.parametrize("greatest", [9, 10**18 - 2, 10**40 - 2])
def test_incremental_merge_adds_only_new_runs_and_preserves_ids(
    spark, tmp_path, output_dir, configure, greatest
):
    configure(PART_SIZE_SETTING, "80")
    index = make_index(
        spark, tmp_path / "index", [f"doc_00{greatest}_0", "doc_8_0", "other"]
    )
    initial_runs = {
        "m.json": make_snapshot_json(
            "doc_5_0", "doc_0_0", "doc_5_512_a", "doc_5_0", "stray", "", "doc_05_0"
        ),
        "n.json": "[{",
    }
    assert (
        merge_runs(index, write_files(tmp_path / "runs", initial_runs), output_dir) == 4
    )
    failures_df = spark.read.parquet(f"{output_dir}/failure_log").select(
        "id", "verdict"
    )
    assert sorted(failures_df.collect()) == [
        ("", "missing_id"),
        ("stray", "no_document"),
    ]
    assert [
        row.path for row in spark.read.parquet(f"{output_dir}/broken_files").collect()
    ] == ["n.json"]

    partitions_before = set(index.partitions())
    assert (
        merge_runs(
            index,
            write_files(tmp_path / "runs", {"a.json": make_snapshot_json("doc_0_0")}),
            output_dir,
        )
        == 1
    )
    assert partitions_before < set(index.partitions())
    assert set(
        index.read()
        .join(read_merged_ids(index), "id")
        .select("id", "path", "old_id", "content")
        .collect()
    ) == {
        (f"doc_{greatest + 1}_0", "m.json", "doc_0_0", "text 1"),
        (f"doc_{greatest + 2}_512_a", "m.json", "doc_5_512_a", "text 2"),
        (f"doc_{greatest + 2}_0", "m.json", "doc_5_0", "text 3"),
        (f"doc_{greatest + 3}_0", "m.json", "doc_05_0", "text 6"),
        (f"doc_{greatest + 4}_0", "a.json", "doc_0_0", "text 0"),
    }


def test_merge_with_missing_rows_is_not_committed(
    spark, tmp_path, output_dir, monkeypatch
):
    index = make_index(spark, tmp_path / "index", ["other"])
    original_append = KeyedTable.append
    runs_dir = write_files(
        tmp_path / "runs", {"a.json": make_snapshot_json("doc_7_0", "doc_8_0")}
    )
    with monkeypatch.context() as patch, pytest.raises(LoadRejectedError):
        patch.setattr(
            KeyedTable,
            "append",
            lambda table, df, approve: original_append(table, df.limit(1), approve),
        )
        merge_runs(index, runs_dir, output_dir)
    assert (index.read().count(), read_merged_ids(index).count()) == (1, 0)
    merge_runs(index, runs_dir, output_dir)
    assert sorted(row.id for row in index.read().collect()) == [
        "doc_0_0",
        "doc_1_0",
        "other",
    ]


def test_multi_index_search_uses_current_rows_and_requires_matching_models(
    spark, tmp_path, output_dir
):
    models = {"b": EmbeddingConfig(), "a": EmbeddingConfig(RenamedEmbedder())}
    indexes = {
        name: make_index(spark, tmp_path / name, ["x"], models[name].index_for(INDEX))
        for name in models
    }
    index_dirs = {name: index.path for name, index in indexes.items()}
    queries = make_queries_df(spark, "word")

    def collect_hits():
        hits_df = search_indexes(
            index_dirs, queries, list(models.values()), postings_dir=output_dir
        )
        return (
            hits_df.orderBy("rank").select("index_name", "id", "vector_rank").collect()
        )

    assert collect_hits() == [("a", "x", None), ("b", "x", None)]
    new_chunks_df = models["b"].add_to(
        spark.createDataFrame([("y", "word")], "id string, content string")
    )
    indexes["b"].upsert(new_chunks_df, deleted=indexes["b"].read())
    assert collect_hits() == [("b", "y", 1), ("a", "x", None)]
    assert [index.version() for index in indexes.values()] == [2, 1]
    with pytest.raises(ValueError, match="needs the model renamed/1536"):
        search_indexes(
            index_dirs, queries, [EmbeddingConfig(), PrecomputedEmbedder("archive")]
        )


def test_index_rejects_different_model_with_same_dimensions(
    spark, tmp_path, output_dir
):
    input_dir = write_files(tmp_path / "in", {"a.txt": make_text(60)})
    other_model = EmbeddingConfig(RenamedEmbedder())
    sync_corpus_to_index(
        spark, input_dir, f"{output_dir}/index", tokenizer=WordTokenizer()
    )
    with pytest.raises(ValueError, match="model hashing/1536, not of renamed/1536"):
        sync_corpus_to_index(
            spark,
            input_dir,
            f"{output_dir}/index",
            embedding=other_model,
            tokenizer=WordTokenizer(),
        )
    with pytest.raises(ValueError, match="model hashing/1536"):
        search_stored_index(
            f"{output_dir}/index", make_queries_df(spark, "the"), other_model
        )
    load_settings = settings.Settings(
        input_dir,
        "",
        f"{output_dir}/index",
        output_dir,
        embedding=other_model,
        recreate_index=False,
    )
    with pytest.raises(ValueError, match="model hashing/1536"):
        settings.run(spark, load_settings)


def test_sync_replaces_embeddings_from_unknown_model(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.txt": make_text(60)})
    index = KeyedTable(spark, f"{tmp_path}/index", INDEX)
    sync_corpus_to_index(spark, input_dir, index.path, tokenizer=WordTokenizer())
    index.replace(index.read())
    synced_df = sync_corpus_to_index(
        spark,
        input_dir,
        index.path,
        embedding=EmbeddingConfig(RenamedEmbedder()),
        tokenizer=WordTokenizer(),
    )
    assert synced_df.select("action", "embedded").collect() == [("updated", True)]
    assert (
        get_embedding_model(KeyedTable(spark, index.path, INDEX).schema)
        == "renamed/1536"
    )


def test_corrupt_snapshot_cannot_empty_index_or_shrink_it_below_threshold(
    spark, tmp_path, output_dir
):
    index = make_index(spark, f"{output_dir}/index", "abcd")
    write_files(tmp_path / "saved", {"all.json": make_snapshot_json(*"abcd")[:-5]})
    config = {
        "OUTPUT_PATH": output_dir,
        "SNAPSHOT_PATH": f"{tmp_path}/saved",
        "UPLOAD_ONLY": "true",
    }
    with pytest.raises(LoadRejectedError, match="0 rows would replace the 4"):
        reload_json_snapshot(spark, str(tmp_path), "saved", output_dir)
    write_files(tmp_path / "saved", {"one.json": make_snapshot_json("a")})
    with pytest.raises(LoadRejectedError, match="1 rows would replace the 4"):
        settings.run(
            spark, settings.Settings.from_text(config | {"MIN_KEPT_SHARE": "0.5"})
        )
    assert index.read().count() == 4

    write_files(tmp_path / "saved", {"all.json": "[]", "one.json": "[]"})
    assert reload_json_snapshot(spark, str(tmp_path), "saved", output_dir).isEmpty()

"""End-to-end tests for the ingestion pipelines and the entry point that selects one from settings."""

import pytest

from chunkmill.__main__ import main
from chunkmill.operators.embedding import EmbeddingConfig, HostedEmbedder
from chunkmill.plans import ingest
from chunkmill.plans.settings import Settings, ingest_from_settings, run
from chunkmill.remote import RetryPolicy, UnfinishedWorkError
from chunkmill.schema import INDEX
from chunkmill.sources.keyed_table import KeyedTable
from chunkmill.sources.snapshots import UnfinishedSnapshotError, read_snapshot
from tests import plain
from tests.tables import CORPUS, assert_rows_equal, hits, make_text, write_files


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_corpus_with_embeddings,
        ingest.ingest_into_existing_index,
        ingest.ingest_tables_to_index,
        ingest.ingest_counts,
        ingest.reload_jsonl_snapshot,
        ingest_from_settings,
    ],
)
def test_edge_case_rows(check_on_odd_rows, job):
    check_on_odd_rows(job)


def test_default_run_recreates_index_and_writes_snapshot(
    spark, check_on_odd_rows, odd_dir, odd, output_dir
):
    KeyedTable(spark, f"{output_dir}/index", INDEX).replace(
        spark.read.parquet(f"{odd_dir}/index_chunks.parquet")
    )
    check_on_odd_rows(ingest.ingest_corpus_to_index, output_dir=output_dir)
    snapshot_df = read_snapshot(spark, f"{output_dir}/snapshot", "json")
    assert_rows_equal(
        snapshot_df,
        [plain.select_fields(chunk, INDEX.names) for chunk in odd.corpus_chunks],
    )


def test_added_fields_are_stored_with_their_attributes(
    spark, check_on_odd_rows, odd_dir, output_dir
):
    KeyedTable(spark, f"{output_dir}/index", INDEX).replace(
        spark.read.parquet(f"{odd_dir}/index_chunks.parquet")
    )
    check_on_odd_rows(ingest.ingest_with_added_fields, output_dir=output_dir)
    assert KeyedTable(spark, f"{output_dir}/index", INDEX).schema.fields == [
        *INDEX,
        *ingest.COMPANY_FIELDS,
    ]


def test_missing_snapshot_leaves_index_unchanged(
    spark, check_on_odd_rows, odd, output_dir, tmp_path
):
    check_on_odd_rows(ingest.reload_json_snapshot, output_dir=output_dir)
    write_files(tmp_path, {"other/notes.txt": ""})
    for snapshot_dir, expected_error in (
        ("absent", FileNotFoundError),
        ("other", UnfinishedSnapshotError),
    ):
        with pytest.raises(expected_error):
            ingest.reload_json_snapshot(spark, str(tmp_path), snapshot_dir, output_dir)
    assert KeyedTable(spark, f"{output_dir}/index", INDEX).read().count() == len(
        odd.reload_json_snapshot()
    )


def test_interrupted_upload_resumes_from_snapshot(spark, odd_dir, odd, output_dir):
    with pytest.raises(UnfinishedSnapshotError):
        ingest.resume_upload(spark, output_dir)
    ingest.save_table_chunks(
        spark, odd_dir, f"{output_dir}/snapshot", embedding=EmbeddingConfig()
    )
    partial_load_df = read_snapshot(spark, f"{output_dir}/snapshot", "jsonl").limit(7)
    KeyedTable(spark, f"{output_dir}/index", INDEX).replace(partial_load_df)
    assert_rows_equal(
        ingest.resume_upload(spark, output_dir), odd.resume_ingest_from_snapshot()
    )


def test_embedder_failure_preserves_previous_snapshot(spark, odd_dir, odd, output_dir):
    def failing_service(request):
        raise ConnectionError("the model is down")

    ingest.ingest_corpus_to_index(spark, odd_dir, output_dir=output_dir)
    embedding = EmbeddingConfig(
        HostedEmbedder(failing_service, "any"), retry=RetryPolicy(attempts=1)
    )
    with pytest.raises(UnfinishedWorkError, match="the model is down"):
        ingest.ingest_corpus_with_embeddings(
            spark, odd_dir, output_dir=output_dir, embedding=embedding
        )
    assert read_snapshot(spark, f"{output_dir}/snapshot", "json").count() == len(
        odd.corpus_chunks
    )


def test_embedding_dimensions_are_configurable_and_mismatch_fails_fast(
    spark, tmp_path, output_dir
):
    input_dir = write_files(tmp_path / "in", {"a.txt": make_text(60)})
    config = {
        "INPUT_PATH": input_dir,
        "OUTPUT_PATH": output_dir,
        "EMBED_BEFORE_UPLOAD": "true",
    }
    for mode in ({}, {"UPLOAD_ONLY": "true"}):
        index = run(
            spark, Settings.from_text(config | mode | {"EMBEDDING_DIMENSIONS": "8"})
        )
        assert len(index.first().embedding) == 8
    with pytest.raises(ValueError, match="width is 1536, but the index's 8"):
        run(
            spark,
            Settings.from_text(
                config | {"RECREATE_INDEX": "false", "INPUT_PATH": "nowhere"}
            ),
        )


@pytest.mark.parametrize("use_jsonl", ["false", "true"])
def test_all_modes_build_same_index_from_directory(
    spark, odd, tmp_path, output_dir, use_jsonl
):
    config = {
        "INPUT_PATH": write_files(tmp_path / "in", CORPUS),
        "OUTPUT_PATH": output_dir,
        "USE_JSONL": use_jsonl,
    }
    streaming_mode = {"UPLOAD_ONLY": "True", "UPLOAD_STREAMING": "TRUE"}
    for run_no, mode in enumerate(
        [{}, {"UPLOAD_ONLY": "true"}, streaming_mode, streaming_mode]
    ):
        settings = Settings.from_text(
            config | mode | {"INDEX_PATH": f"{output_dir}/index-{run_no}"}
        )
        assert_rows_equal(
            run(spark, settings),
            [plain.select_fields(chunk, INDEX.names) for chunk in odd.corpus_chunks],
        )


def test_cli_with_custom_fields_input_pattern_and_external_lookup(
    spark, tmp_path, output_dir
):
    export_csv = f"name,text,status\nacme,{make_text(5)},Active"
    owners_csv = f'name,results\nAcme,"{hits("actionnaire : Alpha")}"'
    write_files(
        tmp_path,
        {"in/new.csv": export_csv, "in/old.csv": export_csv, "owners.csv": owners_csv},
    )
    path_args = [
        f"INPUT_PATH={tmp_path}/in",
        f"LOOKUP_PATH={tmp_path}/owners.csv",
        f"OUTPUT_PATH={output_dir}",
    ]
    input_args = ["CONTENT_FIELDS=text", "METADATA_FIELDS=status", "INPUT_PATTERN=new*"]
    main(
        [
            *path_args,
            *input_args,
            "MIN_CHUNK_TOK=1",
            "SAVE_CHUNKS_LOCALLY=no",
            "EMBED_BEFORE_UPLOAD=true",
        ]
    )

    (row,) = KeyedTable(spark, f"{output_dir}/index", INDEX).read().collect()
    assert (row.id, row.content, row.status, row.actionnaires) == (
        "doc_0_0",
        make_text(5),
        "Active",
        "Alpha",
    )
    assert row.embedding == plain.hashed(make_text(5)).tolist()
    assert not (tmp_path / "output" / "snapshot").exists()


@pytest.mark.parametrize(
    "setting",
    ["CHUNK_TOK=0", "CHUNK_TOK=8192", "CHUNK_TOK=many", "CHUNK_OVER=512", "CHUNK_TOK"],
)
def test_invalid_settings_are_rejected_before_any_write(tmp_path, setting):
    with pytest.raises(SystemExit):
        main([f"INPUT_PATH={tmp_path}", f"OUTPUT_PATH={tmp_path}/out", setting])
    assert not list(tmp_path.iterdir())

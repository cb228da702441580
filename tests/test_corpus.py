"""Tests for reading CSV, lookup and text files from a table or a directory."""

import random

import pytest
from pyspark.sql import functions as F

from chunkmill.sources import corpus
from chunkmill.sources.files import PART_SIZE_SETTING, UnreadableFilesError
from tests.plain import ExpectedResults
from tests.tables import (
    CORPUS,
    add_rows,
    assert_rows_equal,
    timestamp_for_day,
    write_files,
)

JOBS = [
    corpus.scan_corpus,
    corpus.scan_csv,
    corpus.scan_text,
    corpus.scan_lookup,
    corpus.scan_added_format,
    corpus.check_corpus_files,
]


def write_corpus_table(folder, files):
    return add_rows(
        folder,
        corpus_files=[
            {"path": p, "modified_at": timestamp_for_day(0), "body": b}
            for p, b in files.items()
        ],
    )


@pytest.mark.parametrize("job", JOBS)
def test_edge_case_files_in_table(check_on_odd_rows, job):
    check_on_odd_rows(job)


@pytest.mark.parametrize("job", [corpus.scan_corpus, corpus.scan_csv, corpus.scan_text])
def test_directory_scan_matches_table_including_empty_and_hidden_files(
    spark, tmp_path, odd, job
):
    write_files(tmp_path / "my files [1]", CORPUS)
    assert_rows_equal(
        job(spark, str(tmp_path), "my files [1]"), getattr(odd, job.__name__)()
    )


def test_random_csv_parsing_matches_csv_module(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "\\",
        "a",
        "é",
        "NA",
        '"b"',
        "\x85",
    ]
    header = 'name,"page_content",page_language,x\n'
    files = {
        f"{n}.csv": (header + "".join(rng.choices(fragments, k=n % 16))).encode()
        for n in range(3000)
    }
    data_dir = write_corpus_table(tmp_path, files)
    assert_rows_equal(
        corpus.scan_csv(spark, data_dir), ExpectedResults(data_dir).scan_csv()
    )


def test_large_files_are_read_in_splits_and_fully_rejected_if_invalid(
    spark, tmp_path, configure
):
    text = "\nname,page_content\r\n" + "".join(
        f'Ċ{n},"line\n""{n}"", 🙂"\r\n\n5" {n}\n' for n in range(60)
    )
    files = {
        f"{encoding}.csv": text.encode(encoding)
        for encoding in ("utf-8", "utf-8-sig", "utf-16")
    }
    files |= {
        "long.csv": f"{text}a,b,c".encode(),
        "open.csv": f'{text}"'.encode(),
        "bad.csv": text.encode() + b"\xff",
    }
    unterminated = f'{text}a,"{"long " * 200}'.encode()
    files |= {
        "endless.csv": unterminated,
        "ends.csv": unterminated + b'"',
        "endless and bad.csv": unterminated + b"\xff",
    }
    files |= {"whole.txt": text.encode(), "small.csv": b"name,page_content\na,b"}
    expected = ExpectedResults(write_corpus_table(tmp_path, files))
    write_files(tmp_path / "files", files)
    configure(PART_SIZE_SETTING, "101")
    assert_rows_equal(
        corpus.scan_csv(spark, str(tmp_path), "files"), expected.scan_csv()
    )
    assert_rows_equal(
        corpus.check_corpus_files(spark, str(tmp_path), "files"),
        expected.check_corpus_files(),
    )


def test_large_csv_fields_do_not_overflow_stack(spark, tmp_path):
    text = 'name,page_content\na,"' + 'x""\n' * 300_000 + '"'
    data_dir = write_corpus_table(
        tmp_path, {"a.csv": text.encode(), "b.csv": text.encode("utf-16")}
    )
    assert (
        corpus.scan_csv(spark, data_dir).select(F.length("page_content")).collect()
        == [(900_000,)] * 2
    )


def test_skipped_files_are_reported_with_reason(spark, odd_dir, output_dir):
    corpus.scan_csv(spark, odd_dir, output_dir=output_dir)
    assert dict(
        spark.read.parquet(f"{output_dir}/unreadable_files")
        .select("path", "status")
        .collect()
    ) == {
        "a/cut.csv": "undecodable",
        "a/windows.csv": "undecodable",
        "B/long.csv": "malformed",
        "B/unclosed.csv": "malformed",
        "B/semicolons.csv": "missing_columns",
        "B/empty.csv": "empty",
        "B/blank.csv": "empty",
        "z/actionnaires.csv": "missing_columns",
    }


def test_strict_mode_raises_on_invalid_text(spark, odd_dir):
    with pytest.raises(UnreadableFilesError, match="2 files"):
        corpus.scan_text(spark, odd_dir, strict=True)


def test_extensions_and_lookup_path_are_configurable(spark, odd_dir):
    routed_df = corpus.scan_corpus(
        spark, odd_dir, extensions=[".TXT"], lookup_path="Z/actionnaires.csv"
    )
    routes = dict(routed_df.select("path", "route").collect())
    assert (
        routes.items()
        >= {
            "z/actionnaires.csv": "lookup",
            "a/plain.csv": "ignored",
            "t/empty.txt": "txt",
        }.items()
    )


def test_custom_reader_can_reject_files(spark, odd_dir, output_dir):
    rejecting_reader = corpus.Reader("picky", lambda body: F.lit(None).cast("string"))
    corpus.scan_added_format(
        spark, odd_dir, output_dir=output_dir, added_readers={".htm": rejecting_reader}
    )
    assert ("h/page.HTM", "picky", "undecodable") in spark.read.parquet(
        f"{output_dir}/unreadable_files"
    ).collect()


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        corpus.scan_corpus(spark, str(tmp_path), "absent")

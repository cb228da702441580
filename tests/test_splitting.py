"""Tests for reading large files as byte ranges. The files are synthetic, and many are deliberately corrupted."""

import json
import os
import random
import tracemalloc
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chunkmill.sources import files
from chunkmill.sources.files import PART_SIZE_SETTING, list_files, read_parts
from chunkmill.sources.snapshots import scan_chunks_json, scan_chunks_jsonl
from chunkmill.sources.splitting import (
    CsvSplitter,
    JsonArraySplitter,
    JsonLinesSplitter,
)
from tests.plain import csv_table, decode, parse_json_objects
from tests.tables import get_query_plan, write_files


def split_into_parts(splitter, file, range_bytes):
    bounds = [*range(0, file.size(), range_bytes), file.size()]
    summaries = [
        splitter.summarize(file, start, end) for start, end in pairwise(bounds)
    ]
    parts = splitter.cut(file, json.loads(json.dumps(summaries)))
    return [
        prefix + file.read_at(end - start, start) + suffix
        for start, end, prefix, suffix in parts
    ]


def parse_csv_parts(bodies):
    """Return the header and all records of the CSV parts, or the most severe error status if any part fails."""
    texts = [decode(body, True)[1] for body in bodies]
    if None in texts:
        return "undecodable"
    tables = list(map(csv_table, texts))
    statuses = {table[0] for table in tables}
    return (
        (tables[0][1], [row for table in tables for row in table[2]])
        if statuses == {"ok"}
        else min(statuses)
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "utf-16-be"])
def test_csv_splitting_preserves_records(encoding):
    rng, n_split_files = random.Random(0), 0
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        " ",
        "a",
        "é",
        "🙂",
        "\u0a22",
        '"b\n"',
    ]
    for n in range(4_000):
        text = rng.choice(["", "\n", 'a,"b\n",c,d\n', "a,b,c,d,e\r\n"])
        text += "".join(rng.choices(tokens, k=1 + n % 24))
        body = ("\N{BOM}" * (encoding == "utf-16-be") + text).encode(encoding)
        if n % 9 == 0:
            offset = rng.randrange(len(body))
            corrupt_bytes = rng.choice([b"", b"\x80", b"\xdc\xdc", b"\xd8\xd8"])
            body = body[:offset] + corrupt_bytes + body[offset + n % 2 :] + b"  "
        parts = split_into_parts(CsvSplitter(), pa.BufferReader(body), 4 + n % 7)
        assert parse_csv_parts(parts) == parse_csv_parts([body]), body
        n_split_files += len(parts) > 1
    assert n_split_files > 1_000


@pytest.mark.parametrize(
    "splitter, path",
    [(JsonArraySplitter(), "a.json"), (JsonLinesSplitter(), "a.jsonl")],
)
def test_json_splitting_preserves_records(splitter, path):
    rng, n_split_files = random.Random(0), 0
    values = ["},{", "\\", '"', '\\"', "é]", [{"a": 1}, {"b": [{}, {}]}], {}, [], 1.5]
    for n in range(4_000):
        records = [{"id": "a", "x": rng.choices(values, k=n % 4)} for _ in range(n % 7)]
        lines = "\r\n".join(map(json.dumps, records))
        text = (
            json.dumps(records, indent=n % 2 or None)
            if path == "a.json"
            else lines + "\n"
        )
        if n % 3 == 0:
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(["", *'[]{}",\\', "},{"])
                + text[offset + n % 2 :]
                + " "
            )
        bodies = split_into_parts(splitter, pa.BufferReader(text.encode()), 3 + n % 40)
        parts = [parse_json_objects(path, body.decode()) for body in bodies]
        assert (None if None in parts else sum(parts, [])) == parse_json_objects(
            path, text
        ), text
        n_split_files += len(parts) > 1
    assert n_split_files > 1_000


@pytest.mark.parametrize(
    "splitter, start, stand_in",
    [
        (CsvSplitter(), b'name,page_content\na,b\nc,"never closed', b'"'),
        (JsonArraySplitter(), b'[{}, {"id": "never closed', b"["),
    ],
)
def test_unclosed_quote_is_reported_without_buffering_file(splitter, start, stand_in):
    file = pa.BufferReader(start + b"1,more text\n" * 700_000)
    tracemalloc.start()
    parts = split_into_parts(splitter, file, 40_000)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert parts == [stand_in] and peak_bytes < 500_000


def test_reads_file_in_parallel_without_shuffling_content(spark, tmp_path, configure):
    records = [{"id": str(n), "content": f'"}},{{ {n}'} for n in range(2_000)]
    bodies = {
        "a.json": json.dumps(records, indent=1),
        "a.jsonl": "\n".join(map(json.dumps, records)),
    }
    folder = write_files(
        tmp_path / "saved", bodies | {"a.csv": "id,content\n" + '1,"a\nb"\n' * 9_000}
    )
    configure(PART_SIZE_SETTING, "5000")
    parts_df = read_parts(
        list_files(spark, folder),
        {
            "json": JsonArraySplitter(),
            "jsonl": JsonLinesSplitter(),
            "csv": CsvSplitter(),
        },
    )
    assert "body" not in get_query_plan(parts_df).partition("Exchange")[2]
    parts_by_file = parts_df.withColumn("task", F.spark_partition_id()).groupBy("path")
    for _, n_tasks, max_part_bytes in parts_by_file.agg(
        F.count_distinct("task"), F.max(F.length("body"))
    ).collect():
        assert (
            n_tasks == spark.sparkContext.defaultParallelism and max_part_bytes < 5_200
        )

    for scan in (scan_chunks_json, scan_chunks_jsonl):
        scanned_df = scan(spark, str(tmp_path), "saved").select(
            "record_no", "id", "content"
        )
        assert sorted(scanned_df.collect()) == [
            (n, *record.values()) for n, record in enumerate(records)
        ]


def test_large_file_changed_after_listing_is_not_partially_read(
    spark, tmp_path, configure
):
    configure(PART_SIZE_SETTING, "50")
    listing = list_files(
        spark,
        write_files(tmp_path, {"grows.csv": "a,b\n" * 99, "goes.csv": "a,b\n" * 99}),
    )
    write_files(tmp_path, {"grows.csv": "ab,cd\n" * 99})
    (tmp_path / "goes.csv").unlink()
    assert sorted(
        read_parts(listing, {"csv": CsvSplitter()}).select("path", "body").collect()
    ) == [
        ("goes.csv", None),
        ("grows.csv", None),
    ]


def test_flat_directory_listing_is_paginated(tmp_path, monkeypatch):
    write_files(tmp_path, {f"{n}.txt": "" for n in range(3_000)})
    os.symlink(tmp_path / "absent", tmp_path / "broken link")
    monkeypatch.setattr(files, "_ENTRIES_PER_PAGE", 50)
    pages = files._list_folders(f"file:{tmp_path}", [pa.record_batch({"path": [""]})])
    # Read the first page before tracing memory to exclude Arrow's one-time initialization.
    page_sizes = [len(next(pages))]
    tracemalloc.start()
    page_sizes += map(len, pages)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert page_sizes == [50] * 60 and peak_bytes < 150_000

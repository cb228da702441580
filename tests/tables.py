"""Small input tables for tests, and helpers to compare a job's output with expected rows.

All rows are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import io
import json
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain import MAX_CONTENT_BYTES, SOURCE_FIELDS, FILTERS, TEXT_FIELDS

_TIME = pa.timestamp("us", "UTC")
_VECTOR = pa.list_(pa.float32())


def _make_schema(*text_columns, **other_columns):
    return pa.schema(dict.fromkeys(text_columns, pa.string()) | other_columns)


SCHEMAS = {
    "search_results": _make_schema("source_file", *SOURCE_FIELDS, row_id=pa.int64()),
    "shareholder_results": _make_schema("name", "results", row_id=pa.int64()),
    "company_attributes": _make_schema(
        "name", "category", "legal_status", row_id=pa.int64()
    ),
    "text_reports": _make_schema("path", "body"),
    "corpus_files": _make_schema("path", modified_at=_TIME, body=pa.binary()),
    "snapshot_files": _make_schema("path", "body", modified_at=_TIME),
    "index_chunks": _make_schema(*TEXT_FIELDS, embedding=_VECTOR),
    "chunk_uploads": _make_schema(
        *TEXT_FIELDS, embedding=_VECTOR, upload_id=pa.int64(), saved_at=_TIME
    ),
    "search_queries": _make_schema(
        "query_text", *FILTERS, embedding=_VECTOR, query_id=pa.int64()
    ),
    "relevance_labels": _make_schema("id", query_id=pa.int64(), grade=pa.int32()),
    "documents": _make_schema("text", "lang", doc_id=pa.int64()),
    "pages": _make_schema("url", "html", page_id=pa.int64()),
}


def add_rows(folder, **tables):
    """Append a Parquet file to each named table under the folder, and return the folder path."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def write_files(folder, files):
    for path, body in files.items():
        Path(folder, path).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, path).write_bytes(body.encode() if isinstance(body, str) else body)
    return str(folder)


def collect_rows(df):
    return df.toArrow().to_pylist()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_rows_equal(result, expected):
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-7 tolerance."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [
                repr(value) for value in row.values() if not isinstance(value, float)
            ],
        )

    def values_equal(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7) if both_floats else a == b

    actual = sort_rows(result if isinstance(result, list) else collect_rows(result))
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(values_equal, actual_row.values(), expected_row.values())
        ), f"{str(actual_row)[:900]} is not {str(expected_row)[:900]}"
    assert len(actual) == len(expected)


def timestamp_for_day(day_offset):
    return datetime(2025, 1, 6, 23, 30, tzinfo=UTC) + timedelta(days=day_offset)


def make_text(n_tokens, word="the"):
    """Return text with exactly n_tokens word tokens. The BPE token count is the same if the word is common."""
    return " ".join([word] * n_tokens)


def vector(seed, scale=1.0):
    return (
        (np.random.default_rng(seed).normal(size=1536).round(1) * scale)
        .astype(np.float32)
        .tolist()
    )


def hits(*snippets):
    return repr([{"snippet": snippet, "date": None} for snippet in snippets])


EDGE_CASE_WHITESPACE = "\x1c\x85\xa0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\t"
EDGE_CASE_TEXTS = [
    "",
    EDGE_CASE_WHITESPACE,
    *(make_text(n) for n in (49, 50, 512, 561, 562, 1100)),
    f"\N{BOM} <b>kept</b>\r\n{make_text(60)}\r\r\n{EDGE_CASE_WHITESPACE}",
    "🙂é漢 " * 400,
    "<|endoftext|> " * 30,
    f"{make_text(40)} {'x' * 36_000} {make_text(40)}",
    f"{make_text(60)} " + ("=" * 640 + " ") * 120,
]
_PAGES = [
    None,
    " NaN ",
    "<p></p><!-- nothing -->",
    f"<html><head><title>T</title><style>a>b{{}}</style></head><a title='a>b'>{make_text(70)}</a>&nbsp;&amp;lt;<div cla",
    f"R&D 1 < 2 {make_text(55)}<script>if (a<b) lost",
    *EDGE_CASE_TEXTS,
]
_NAMES = [
    "Acme",
    " ACME\xa0",
    "acme",
    "Großbau",
    "Société",
    "Socie\N{COMBINING ACUTE ACCENT}té",
    "",
    None,
]
_NAMES += ["Umbra", "Nobody"]
_SHAREHOLDERS_CSV = f'results,name\n"{hits("actionnaire : Old")}",acme\n"{hits("actionnaire : U")}",Umbra'
_LATER_SHAREHOLDERS_CSV = (
    f'name,results\n ACME ,"{hits("Actionnaires - B; actionnaire : A")}"\n,[]'
)
_EXPORT_CSV = f'name,page_content,page_language\nAcme,"{make_text(60)}, ""said""\nso",fr\n\n \t\n007,N/A\n,<br>,NULL\n'
CORPUS = {
    "a/plain.csv": _EXPORT_CSV.encode(),
    "a/marked.CSV": _EXPORT_CSV.encode("utf-8-sig"),
    "a/little.csv": _EXPORT_CSV.replace("\n", "\r\n").encode("utf-16"),
    "a/big.csv": ("\N{BOM}" + _EXPORT_CSV.replace("Acme", "🙂")).encode("utf-16-be"),
    "a/cut.csv": _EXPORT_CSV.encode("utf-16")[:-1],
    "a/windows.csv": "name,page_content\nSociété,é".encode("cp1252"),
    "B/reordered.csv": f'x,page_content,name,name\r1,5" {make_text(60)}\\,"um"bra,second\r"",""""'.encode(),
    "B/long.csv": b"name,page_content\na,b\nc,d,e",
    "B/unclosed.csv": b'name,page_content\na,b\nc,"d',
    "B/semicolons.csv": b"name;page_content\na;b",
    "B/header.csv": b"name,page_content",
    "B/empty.csv": b"",
    "B/blank.csv": b"\xef\xbb\xbf\n  \n",
    "data/ACTIONNAIRES.csv": _SHAREHOLDERS_CSV.encode(),
    "z/Data/actionnaires.csv": _LATER_SHAREHOLDERS_CSV.encode("utf-16"),
    "z/more/data/actionnaires.csv": b"name,other\nAcme,x",
    "z/actionnaires.csv": b"name,results\nAcme,[]",
    "t/_note+100%25 é.txt": EDGE_CASE_TEXTS[8].encode(),
    "t/.hidden.txt": make_text(9000).encode(),
    "t/empty.txt": b"",
    "t/latin.TXT": "é".encode("latin-1"),
    "t/wide.txt": "text".encode("utf-16"),
    "h/page.HTM": b"<p>a</p><p>b&eacute;</p>",
    "h/bad.html": b"\xff",
    "o/.csv": b"a",
    "o/dot.": b"a",
    "o.txt/none": b"a",
}
_RECORDS = [
    {
        "id": "doc_1_0",
        "content": "first é\N{LINE SEPARATOR}\x85",
        "embedding": vector(1),
        "filename": None,
    },
    {
        "id": "doc_1_0",
        "search_result_title": 404,
        "a/b~": {"w": [1, 2.5e-7, {"boost": 1.0}, True, "3.5"]},
    },
    {"id": "doc_1_0", "embedding": [0.5]},
    {"id": "new", "ID": "other", "content": '},{ " \\', "embedding": vector(2)},
    {"id": "", "embedding": []},
    {"content": "x" * (MAX_CONTENT_BYTES + 1)},
]
SNAPSHOTS = {
    "good.json": json.dumps(_RECORDS, indent=2),
    "good.jsonl": "\r\n \t\n".join(
        json.dumps(record, ensure_ascii=False) for record in _RECORDS
    ),
    "later.json": '[{"id": "x", "id": "new", "content": "later"}]',
    "later.jsonl": '{"id": "new", "content": "later"}\r{}',
    "none.json": " [ ] ",
    "empty.json": "",
    "empty.jsonl": "",
    "cut.json": json.dumps(_RECORDS)[:-9],
    "object.json": '{"id": "a"}',
    "trailing.json": '[{"id": "a"}] x',
    "twice.json": '[{"id": "a"}],[{"id": "b"}]',
    "stray.json": '[{"id": "a"}, null]',
    "quotes.json": "[{'id': 'a'}]",
    "nan.json": '[{"id": "a", "embedding": [NaN]}]',
    "pending.jsonl": '{"id": "a"}\n{"id": "b", "embedding": "pending"}',
    "holes.jsonl": '{"id": "a", "embedding": [1, null]}',
    "digits.jsonl": '{"id": "a", "embedding": ["1"]}',
    "two.jsonl": '{"id": "a"},{"id": "b"}',
    "array.jsonl": '[{"id": "a"}]',
    "left.json.tmp": "[]",
}


def make_edge_case_tables():
    """Build all twelve input tables with nulls, duplicates, hot keys and boundary values."""
    invalid_vectors = [
        [],
        [0.5],
        [0.0] * 1536,
        *([invalid, *vector(0)[1:]] for invalid in (None, math.nan, -math.inf)),
    ]
    contents = [
        None,
        "",
        "?!",
        "Alpha beta",
        "beta ALPHA",
        "l'été_2 İx ΣΟΦΟΣ m²",
        ' "q"\n\x00\\ ',
        "é" * (MAX_CONTENT_BYTES // 2),
    ]
    contents += [
        f"{make_text(n % 5, 'alpha')} {make_text(n % 3, 'beta')} gamma{n % 4} {make_text(n)}"
        for n in range(22)
    ]
    contents += ["1 " * 9000]
    ids = [
        "doc_1_0",
        "doc_1_512",
        "doc_1_1024_a",
        "doc_1_1024_b_a",
        "doc_01_0",
        "1",
        "Doc_1_0",
        "doc_1_" + "9" * 25,
    ]
    ids += [f"doc_{2 + n % 3}_{n * 512}" for n in range(len(contents) - len(ids))]
    vectors = [
        *invalid_vectors,
        None,
        None,
        *(vector(n % 9, 1 + n % 2) if n % 6 else None for n in range(22)),
        None,
    ]
    index = [
        {
            "id": key,
            "content": content,
            "embedding": embedding,
            "search_result_title": ["T", "", None][n % 3],
        }
        | {
            "page_language": ["fr", "FR"][n % 2],
            "actionnaires": [None, "", "Non trouvé", "A"][n % 4],
        }
        for n, (key, content, embedding) in enumerate(
            zip(ids, contents, vectors, strict=True)
        )
    ]
    uploads = [
        index[9],
        index[10] | {"embedding": None},
        {"id": "hot", "content": "first", "embedding": vector(3)},
        {"id": "hot", "content": contents[11]},
        *(
            {"id": "hot", "content": "spoiled", "embedding": values}
            for values in invalid_vectors
            if values != invalid_vectors[2]
        ),
        {"id": "hot", "content": "x" * (MAX_CONTENT_BYTES + 1)},
        {"id": "doc_1_1024_b_a", "content": None, "embedding": invalid_vectors[2]},
        {"id": " ", "content": "x" * MAX_CONTENT_BYTES},
        {"id": ""},
        {"id": None},
    ]
    for n, row in enumerate(uploads):
        uploads[n] = row | {
            "upload_id": 10 * n - 20,
            "saved_at": timestamp_for_day(-n % 3) if n % 4 else None,
        }
    query_texts = [
        None,
        "",
        "?",
        "unknown",
        "alpha",
        "ALPHA alpha beta",
        "the gamma1",
        "été σοφος i",
    ]
    query_texts += ["beta the", "alpha the"]
    filters = {
        4: {"filter_language": "fr"},
        5: {"filter_title": "", "filter_language": "FR"},
        8: {"filter_link": "none"},
    }
    query_vectors = [
        None,
        invalid_vectors[1],
        invalid_vectors[2],
        invalid_vectors[4],
        *map(vector, range(6)),
    ]
    raw_results = [
        hits("actionnaire : Old"),
        hits(
            "Actionnaires - Beta (20%)",
            "actionnaire – Alpha; actionnaire : Éric",
            "actionnaires: no",
        ),
        "({'snippet': 'actionnaire\\x20:\\xa0Société', 'x': {'snippet': 'actionnaire : Inner'}}, {}) \n",
        hits("actionnaire : Éric"),
        hits("actionnaire : Lost", None),
        '[{"snippet": "actionnaire : Json", "date": null}]',
        "{'snippet': 'actionnaire : Lone'}",
        "print('actionnaire : Call')",
        None,
    ]
    company_names = [
        "acme",
        "Acme ",
        "GROSSBAU",
        "Société",
        "x",
        "x",
        "x",
        "x",
        "umbra",
    ]
    lookup = [
        *zip(["Umbra", " ", None], [hits("actionnaire : Alpha")] * 3),
        *zip(company_names, raw_results),
    ]
    return {
        "search_results": [
            {
                "row_id": 1000 - 7 * n,
                "source_file": ["b.csv", "B.csv", "é.csv", "r/2"][n % 4],
                "page_content": page,
            }
            | {
                "name": _NAMES[n % 10],
                "page_language": [" fr", "nan", None][n % 3],
                "search_result_title": " <i> ",
            }
            | {
                "search_result_snippet": "a" if n >= len(_PAGES) else " ",
                "page_description": "<br>" if n % 2 else None,
            }
            for n, page in enumerate(_PAGES * 2)
        ],
        "shareholder_results": [
            dict(row_id=n, name=name, results=raw)
            for n, (name, raw) in enumerate(lookup)
        ][::-1],
        "company_attributes": [
            {"row_id": 2, "name": "ACME", "category": " Tools ", "legal_status": "nan"},
            {"row_id": 1, "name": "acme", "category": "Old", "legal_status": "Active"},
            {"row_id": 3, "name": None, "category": "None", "legal_status": "None"},
            {"row_id": 4, "name": "Nobody", "category": None, "legal_status": "Closed"},
        ],
        "text_reports": [
            {"path": f"r/{n}", "body": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "corpus_files": [
            {"path": path, "modified_at": timestamp_for_day(0), "body": body}
            for path, body in CORPUS.items()
        ],
        "snapshot_files": [
            {
                "path": path,
                "modified_at": timestamp_for_day(-1 if path == "later.json" else 0),
                "body": body,
            }
            for path, body in SNAPSHOTS.items()
        ],
        "index_chunks": index,
        "chunk_uploads": uploads[::-1] + uploads[2:6],
        "search_queries": [
            {
                "query_id": n - 2,
                "query_text": text,
                "embedding": query_vectors[n],
                **filters.get(n, {}),
            }
            for n, text in enumerate(query_texts)
        ],
        "relevance_labels": [
            {
                "query_id": n % 11 - 2,
                "id": [*ids, "absent"][n * 5 % 32],
                "grade": [0, 1, None, 3, 2, -1, 0][n % 7],
            }
            for n in range(400)
        ],
        "documents": [
            {"doc_id": n, "text": t, "lang": ["en", " "][n % 2]}
            for n, t in enumerate([None, *EDGE_CASE_TEXTS])
        ],
        "pages": [
            {"page_id": n, "url": ["u", "nan"][n % 2], "html": page}
            for n, page in enumerate(_PAGES)
        ],
    }

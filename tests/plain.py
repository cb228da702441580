"""Reference implementations that compute each job's expected output in plain Python, independently of the library."""

from __future__ import annotations

import ast
import base64
import csv
import hashlib
import io
import json
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache, cached_property
from html.parser import HTMLParser
from itertools import groupby, permutations

import numpy as np
import pyarrow.parquet as pq
import tiktoken
from pandas._libs.parsers import STR_NA_VALUES

CONTENT_FIELDS = ["search_result_snippet", "page_description", "page_content"]
METADATA_FIELDS = ["search_result_title", "search_result_link", "page_language"]
SOURCE_FIELDS = ["name", *METADATA_FIELDS[:2], *CONTENT_FIELDS, "page_language"]
TEXT_FIELDS = ["id", *METADATA_FIELDS, "actionnaires", "filename", "content"]
SOURCE_KEY = ["source_path", "kind", "row_id"]
FILTERS = dict(
    zip(
        ["filter_title", "filter_link", "filter_language", "filter_filename"],
        [*METADATA_FIELDS, "filename"],
    )
)
NOT_FOUND = "Non trouvé"
MAX_CONTENT_BYTES = 32_766
# Pre-tokenization regex for the 50,000-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

csv.field_size_limit(1 << 30)


def select_fields(row, fields, **extra_fields):
    return {name: row.get(name) for name in fields} | extra_fields


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def clean_cell(cell):
    return (
        cell if cell is not None and cell.strip().lower() not in ("", "nan") else None
    )


def key_of(row):
    return None if row["name"] is None else row["name"].strip().upper()


def file_text(text):
    return re.sub(r"\r\n?", "\n", text).strip()


def page_text(page):
    class TextExtractor(HTMLParser):
        RCDATA_CONTENT_ELEMENTS = ()

        def handle_data(self, data):
            if self.cdata_elem not in ("script", "style"):
                fragments.append(data)

        def unknown_decl(self, data):
            fragments.append(
                data.removeprefix("CDATA[") if data.startswith("CDATA[") else ""
            )

    fragments, parser = [], TextExtractor()
    parser.feed(page)
    if parser.rawdata.startswith("<") and not parser.cdata_elem:
        parser.rawdata = parser.rawdata.replace("<", "&lt;")
    parser.close()
    return " ".join("".join(fragments).split())


def build_content(row, fields=CONTENT_FIELDS):
    return "\n".join(
        page_text(row[field]) for field in fields if clean_cell(row[field])
    ).strip()


def parse_snippets(cell):
    try:
        hits = ast.literal_eval(cell.rstrip())
        snippets = [hit.get("snippet", "") for hit in hits]
    except (AttributeError, SyntaxError, TypeError, ValueError):
        return []
    return snippets if all(isinstance(snippet, str) for snippet in snippets) else []


def mentions_in(snippet):
    return [
        name.strip()
        for name in re.findall(r"(?i)actionnaires? [-:–]?\s?([a-z0-9,.() ]+)", snippet)
    ]


def extract_shareholder_names(row):
    return sorted(
        {
            name
            for snippet in parse_snippets(row["results"])
            for name in mentions_in(snippet)
        }
    )


def format_shareholders(row):
    return (
        "; ".join(extract_shareholder_names(row))
        if extract_shareholder_names(row)
        else NOT_FOUND
    )


@cache
def vocabulary(name="byte_bpe_50k"):
    with open(f"{os.environ['TOKENIZER_DIR']}/{name}.tiktoken", "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def byte_pairs(text, name="byte_bpe_50k"):
    return vocabulary(name).decode_tokens_bytes(
        vocabulary(name).encode_ordinary(text or "")
    )


def words(text):
    return [word.encode() for word in re.findall(r"\s*\S+", (text or "").strip())]


def split_into_chunks(tokens, size=512, overlap=0, minimum=50, cap=MAX_CONTENT_BYTES):
    windows = [
        (start, "", tokens[start : start + size])
        for start in range(0, len(tokens), size - overlap)
    ]
    pending = [window for window in windows if len(window[2]) >= minimum]
    while pending:
        start, suffix, chunk_tokens = pending.pop()
        text = b"".join(chunk_tokens).decode(errors="replace")
        midpoint = len(chunk_tokens) // 2
        if midpoint and len(text.encode()) > cap:
            pending += [
                (start, f"{suffix}_a", chunk_tokens[:midpoint]),
                (start, f"{suffix}_b", chunk_tokens[midpoint:]),
            ]
        else:
            yield {
                "token_offset": start,
                "suffix": suffix,
                "n_tokens": len(chunk_tokens),
                "content": text,
            }


def chunks(documents, id_field, tokenize=byte_pairs, **chunk_options):
    return [
        document
        | chunk
        | {"id": f"doc_{document[id_field]}_{chunk['token_offset']}{chunk['suffix']}"}
        for document in documents
        for chunk in split_into_chunks(tokenize(document["content"]), **chunk_options)
    ]


def with_doc_idx(rows, order_by):
    return [
        row | {"doc_idx": n}
        for n, row in enumerate(
            sorted(rows, key=lambda row: [row[c] for c in order_by])
        )
    ]


@cache
def terms_of(text):
    runs = groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return Counter("".join(run) for is_term, run in runs if is_term)


def l2_normalize(vector):
    vector = np.asarray(vector, np.float64)
    return vector / (np.linalg.norm(vector) or 1)


def hashed(text, width=1536):
    vector = np.zeros(width)
    for term, count in terms_of(text).items():
        term_hash = int(hashlib.md5(term.encode()).hexdigest()[:8], 16)
        vector[term_hash % width] += count if term_hash < 2**31 else -count
    return l2_normalize(vector)


def is_finite(vector):
    return None not in vector and bool(np.isfinite(vector).all())


def is_valid_vector(vector):
    return (
        vector is not None and len(vector) == 1536 and is_finite(vector) and any(vector)
    )


def l1_norm(vector):
    return (
        None
        if vector is None
        else float(np.nan_to_num(np.abs(np.array(vector, float)), posinf=0).sum())
    )


def summarize_rows(rows, fields=TEXT_FIELDS):
    return [
        select_fields(row, fields, embedding_l1=l1_norm(row.get("embedding")))
        for row in rows
    ]


def with_embeddings(rows):
    return [
        row | {"embedding": hashed(row["content"]).astype(np.float32)} for row in rows
    ]


def upsert_loads(*loads):
    return list({row["id"]: row for load in loads for row in load}.values())


def get_validation_status(row):
    vector = row["embedding"]
    failures = {
        "missing_id": not row["id"],
        "content_too_long": len((row["content"] or "").encode()) > MAX_CONTENT_BYTES,
        "wrong_width": vector is not None and len(vector) != 1536,
        "bad_value": vector is not None and not is_finite(vector),
    }
    return next((name for name, failed in failures.items() if failed), "ok")


def simulate_delivery(batch_no, is_valid):
    attempts = (batch_no + 5) % 7 + 1
    status = "failed" if attempts == 7 else "delivered" if is_valid else "rejected"
    return {"batch_no": batch_no, "attempts": min(attempts, 6), "status": status}


def decode(body, allow_utf16):
    for encoding in ["utf-8", "utf-16"][
        : 1 + (allow_utf16 and body[:2] in (b"\xff\xfe", b"\xfe\xff"))
    ]:
        try:
            return encoding, body.decode(encoding)
        except UnicodeError:
            pass
    return None, None


def csv_table(text):
    """Parse decoded CSV text and return its status, header and rows."""
    lines = [*io.StringIO(text.removeprefix("\N{BOM}") + "\n", newline=""), "the end"]
    reader = csv.reader(lines)
    records = []
    first_line = 0
    for cells in reader:
        if lines[first_line].strip(" \t\r\n"):
            records.append(cells)
        first_line = reader.line_num
    if records.pop() != ["the end"] or any(
        len(cells) > len(records[0]) for cells in records
    ):
        return "malformed", [], []
    if not records:
        return "empty", [], []
    header, *rows = records
    padded = [
        [None if cell in STR_NA_VALUES else cell for cell in row] + [None] * len(header)
        for row in rows
    ]
    return (
        "ok",
        header,
        [{name: row[header.index(name)] for name in header} for row in padded],
    )


def parse_json_objects(path, body):
    """Parse a JSON or JSONL snapshot file into records, returning None if it is malformed."""

    def parse_json(text):
        return json.loads(text, parse_constant=int)

    def is_record(value):
        if not isinstance(value, dict) or value.get("embedding") is None:
            return isinstance(value, dict)
        return isinstance(value["embedding"], list) and all(
            type(x) in (int, float) for x in value["embedding"]
        )

    try:
        lines = [line for line in re.split("[\r\n]", body) if line.strip(" \t")]
        parsed = (
            parse_json(body) if path.endswith(".json") else list(map(parse_json, lines))
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) and all(map(is_record, parsed)) else None


def rank_top_k(scores, k):
    """Return the top ``k`` ranked hits per query from ``{query_id: {id: score}}``."""
    return [
        {"query_id": query_id, "rank": rank, "id": key, "score": -score}
        for query_id, query_scores in scores.items()
        for rank, (score, key) in enumerate(
            sorted((-round(s, 6), key) for key, s in query_scores.items())[:k], 1
        )
    ]


def compute_cosine_scores(query_vectors, chunk_vectors):
    keys = list(chunk_vectors)
    matrix = np.array(
        [l2_normalize(vector) for vector in chunk_vectors.values()]
    ).reshape(len(chunk_vectors), 1536)
    return {
        query_id: dict(zip(keys, (matrix @ l2_normalize(vector)).tolist()))
        for query_id, vector in query_vectors.items()
    }


def agreement(rows):
    outcomes = [
        (better["score"] > worse["score"]) + (better["score"] == worse["score"]) / 2
        for query_rows in group_rows(rows, "query_id").values()
        for better, worse in permutations(query_rows, 2)
        if better["grade"] > worse["grade"]
    ]
    return np.mean(outcomes), len(outcomes)


def compute_postings(index):
    return [
        {
            "term": term,
            "id": row["id"],
            "tf": tf,
            "doc_len": terms_of(row["content"]).total(),
        }
        for row in index
        for term, tf in terms_of(row["content"]).items()
    ]


class ExpectedResults:
    """Expected rows, one method per job, computed from the tables in ``data_dir`` and any ``table_overrides``."""

    def __init__(self, data_dir, **table_overrides):
        self.data_dir = data_dir
        self.tables = table_overrides

    def table(self, name):
        if name not in self.tables:
            self.tables[name] = pq.read_table(
                f"{self.data_dir}/{name}.parquet"
            ).to_pylist()
        return self.tables[name]

    @cached_property
    def files(self):
        files = []
        for file in self.table("corpus_files"):
            filename = file["path"].split("/")[-1]
            dot_index = filename.rfind(".")
            extension = (
                filename[dot_index:].lower()
                if 0 < dot_index < len(filename) - 1
                else ""
            )
            route = {".csv": "csv", ".txt": "txt"}.get(extension, "ignored")
            if route == "csv" and "data/actionnaires.csv" in file["path"].lower():
                route = "lookup"
            encoding, text = decode(file["body"], extension == ".csv")
            status, rows = ("ok", [{}]) if encoding else ("undecodable", [])
            if encoding and extension == ".csv":
                status, header, rows = csv_table(text)
                has_columns = (
                    {"name", "results"} <= set(header)
                    if route == "lookup"
                    else set(CONTENT_FIELDS) & set(header)
                )
                status = (
                    "missing_columns" if status == "ok" and not has_columns else status
                )
            metadata = dict(
                filename=filename,
                extension=extension,
                route=route,
                encoding=encoding,
                status=status,
            )
            files.append(file | metadata | {"text": text, "rows": rows})
        return files

    def scan_corpus(self):
        return [
            select_fields(
                f, ["path", "filename", "extension", "route"], n_bytes=len(f["body"])
            )
            for f in self.files
        ]

    def _records(self, files, columns):
        return [
            {"path": f["path"], "row_no": n} | select_fields(row, columns)
            for f in files
            for n, row in enumerate(f["rows"])
        ]

    def scan_csv(self):
        return self._records(
            (f for f in self.files if f["route"] == "csv"), SOURCE_FIELDS
        )

    def scan_lookup(self):
        files = (f for f in self.files if (f["route"], f["status"]) == ("lookup", "ok"))
        return self._records(files, ["name", "results"])

    def scan_text(self):
        rows = [row for row in self.scan_added_format() if row["reader"] == "txt"]
        return [select_fields(row, ["path", "filename", "content"]) for row in rows]

    def scan_added_format(self):
        readers = {
            ".txt": ("txt", file_text),
            ".html": ("html", page_text),
            ".htm": ("html", page_text),
        }
        files = [
            (f, *readers[f["extension"]])
            for f in self.files
            if f["extension"] in readers and f["encoding"]
        ]
        return [
            select_fields(
                file,
                ["path"],
                reader=name,
                filename=file["filename"],
                content=read(file["text"]),
            )
            for file, name, read in files
        ]

    def check_corpus_files(self):
        return [
            select_fields(
                f,
                ["path", "route", "encoding", "status"],
                n_records=len(f["rows"]) * (f["status"] == "ok"),
            )
            for f in self.files
            if f["route"] != "ignored"
        ]

    def _documents(self, rows, lookup_rows):
        lookup = {
            key_of(row): format_shareholders(row)
            for row in lookup_rows
            if row["name"] is not None
        }
        return [
            row
            | {name: clean_cell(row[name]) for name in METADATA_FIELDS}
            | {"actionnaires": lookup.get(key_of(row), NOT_FOUND), "content": content}
            for row in rows
            if (content := build_content(row))
        ]

    @cache
    def read_documents(self):
        lookup_rows = with_doc_idx(self.scan_lookup(), ["path", "row_no"])
        documents = self._documents(self.scan_csv(), lookup_rows) + [
            row | {"row_no": 0} for row in self.scan_text()
        ]
        return [
            select_fields(row, ["doc_idx", "path", "row_no", *TEXT_FIELDS[1:]])
            for row in with_doc_idx(documents, ["path", "row_no"])
        ]

    def snapshot_records(self, layout, files=None):
        def as_text(value):
            return (
                value
                if value is None or isinstance(value, str)
                else json.dumps(value, separators=",:")
            )

        return [
            select_fields(file, ["path", "modified_at"], record_no=n, found=record)
            | {name: as_text(record.get(name)) for name in TEXT_FIELDS}
            | {
                "embedding": (
                    None
                    if record.get("embedding") is None
                    else np.float32(record["embedding"]).tolist()
                )
            }
            for file in files or self.table("snapshot_files")
            if file["path"].endswith(f".{layout}")
            for n, record in enumerate(
                parse_json_objects(file["path"], file["body"]) or []
            )
        ]

    def scan_chunks_json(self, layout="json"):
        return [
            select_fields(row, ["path", "record_no", *TEXT_FIELDS])
            | {
                "embedding_dims": (
                    None if row["embedding"] is None else len(row["embedding"])
                )
            }
            | {
                "embedding_l1": (
                    None
                    if row["embedding"] is None
                    else float(sum(map(abs, row["embedding"])))
                )
            }
            for row in self.snapshot_records(layout)
        ]

    def scan_chunks_jsonl(self):
        return self.scan_chunks_json("jsonl")

    def check_snapshot_files(self):
        for file in self.table("snapshot_files"):
            layout = file["path"].rpartition(".")[2]
            if file["path"].endswith((".json", ".jsonl")):
                records = self.snapshot_records(layout, [file])
                valid_records = [
                    row for row in records if get_validation_status(row) == "ok"
                ]
                yield {
                    "path": file["path"],
                    "layout": layout,
                    "broken": parse_json_objects(file["path"], file["body"]) is None,
                    "n_records": len(records),
                    "n_refused": len(records) - len(valid_records),
                    "n_ids": len({row["id"] for row in valid_records}),
                    "n_embedded": sum(
                        row["embedding"] is not None for row in valid_records
                    ),
                }

    def normalize_numerics(self):
        def iter_floats(value, pointer):
            if isinstance(value, float):
                yield pointer, value
            elif isinstance(value, (dict, list)):
                for key in value if isinstance(value, dict) else range(len(value)):
                    yield from iter_floats(
                        value[key],
                        pointer + "/" + str(key).replace("~", "~0").replace("/", "~1"),
                    )

        return [
            select_fields(row, ["path", "record_no"], pointer=pointer, number=number)
            for row in self.snapshot_records("json")
            for pointer, number in iter_floats(row["found"], "")
        ]

    def write_chunks_json(self):
        return summarize_rows(self.table("index_chunks"))

    write_chunks_jsonl = write_chunks_json

    def valid_values(self):
        for source_file, rows in group_rows(
            self.table("search_results"), "source_file"
        ).items():
            for name in SOURCE_FIELDS:
                value_counts = Counter(
                    row[name] and row[name].strip().lower() for row in rows
                )
                missing_counts = {
                    "n_null": value_counts[None],
                    "n_blank": value_counts[""],
                    "n_nan": value_counts["nan"],
                }
                n_valid = len(rows) - sum(missing_counts.values())
                yield {
                    "source_file": source_file,
                    "field_name": name,
                    **missing_counts,
                    "n_valid": n_valid,
                }

    def html_to_text(self):
        rows = self.table("search_results")
        pages = {row["row_id"]: row["page_content"] for row in rows}
        return [
            {"row_id": row_id, "clean_content": page and page_text(page)}
            for row_id, page in pages.items()
        ]

    def normalize_whitespace(self):
        collapsed = [
            (row, " ".join(row["body"].split())) for row in self.table("text_reports")
        ]
        return [
            select_fields(
                row, ["path"], content=text, n_removed=len(row["body"]) - len(text)
            )
            for row, text in collapsed
        ]

    def assemble_content(self):
        return [
            select_fields(
                row,
                ["row_id"],
                content=build_content(row),
                n_fields=sum(bool(clean_cell(row[name])) for name in CONTENT_FIELDS),
            )
            for row in self.table("search_results")
        ]

    def project_metadata(self):
        return [
            select_fields(
                row, ["row_id"], **{c: clean_cell(row[c]) for c in METADATA_FIELDS}
            )
            for row in self.table("search_results")
        ]

    def drop_empty_documents(self):
        for source_file, rows in group_rows(
            self.table("search_results"), "source_file"
        ).items():
            n_documents = sum(bool(build_content(row)) for row in rows)
            n_without_fields = sum(
                not any(clean_cell(row[name]) for name in CONTENT_FIELDS)
                for row in rows
            )
            yield {
                "source_file": source_file,
                "n_documents": n_documents,
                "n_without_fields": n_without_fields,
                "n_markup_only": len(rows) - n_documents - n_without_fields,
            }

    @cached_property
    def lookup_rows(self):
        return sorted(self.table("shareholder_results"), key=lambda row: row["row_id"])

    @cached_property
    def row_documents(self):
        return self._documents(self.table("search_results"), self.lookup_rows)

    @cached_property
    def reports(self):
        return [
            {
                "source_path": row["path"],
                "kind": "txt",
                "row_id": 0,
                "path": row["path"],
            }
            | {
                "filename": row["path"].split("/")[-1],
                "content": file_text(row["body"]),
            }
            for row in self.table("text_reports")
        ]

    def prepare_csv_documents(self):
        columns = ["row_id", "source_file", *METADATA_FIELDS, "actionnaires", "content"]
        return [select_fields(row, columns) for row in self.row_documents]

    def union_documents(self):
        rows = [
            row | {"source_path": row["source_file"], "kind": "csv"}
            for row in self.row_documents
        ]
        return [
            select_fields(row, [*SOURCE_KEY, *TEXT_FIELDS[1:]])
            for row in rows + self.reports
        ]

    def document_ordinal(self):
        return [
            select_fields(row, [*SOURCE_KEY, "doc_idx"])
            for row in with_doc_idx(self.union_documents(), SOURCE_KEY)
        ]

    def normalize_key(self):
        source_counts = Counter(row["name"] for row in self.table("search_results"))
        lookup_counts = Counter(row["name"] for row in self.lookup_rows)
        return [
            dict(
                name=name,
                name_key=name.strip().upper(),
                n_source_rows=source_counts[name],
                n_lookup_rows=lookup_counts[name],
            )
            for name in (source_counts + lookup_counts).keys() - {None}
        ]

    def parse_result_snippets(self):
        return [
            select_fields(row, ["row_id"], item_no=n, snippet=snippet)
            for row in self.lookup_rows
            for n, snippet in enumerate(parse_snippets(row["results"]))
        ]

    def extract_mentions(self):
        return [
            select_fields(row, ["row_id", "item_no"], match_no=n, mention=mention)
            for row in self.parse_result_snippets()
            for n, mention in enumerate(mentions_in(row["snippet"]))
        ]

    def distinct_mentions(self):
        return [
            select_fields(
                row,
                ["row_id"],
                actionnaires=format_shareholders(row),
                n_mentions=len(extract_shareholder_names(row)),
            )
            for row in self.lookup_rows
        ]

    @cached_property
    def companies(self):
        return {
            key: rows
            for key, rows in group_rows(self.lookup_rows, key_of).items()
            if key is not None
        }

    def lookup_last_wins(self):
        return [
            {
                "name_key": key,
                "actionnaires": format_shareholders(rows[-1]),
                "row_id": rows[-1]["row_id"],
                "n_rows": len(rows),
            }
            for key, rows in self.companies.items()
        ]

    def enrich_lookup(self):
        lookup = {
            row["name_key"]: row["actionnaires"] for row in self.lookup_last_wins()
        }
        return [
            select_fields(
                row,
                ["row_id"],
                name_key=key,
                matched=key in lookup,
                actionnaires=lookup.get(key, NOT_FOUND),
            )
            for row in self.table("search_results")
            for key in [key_of(row)]
        ]

    def enrich_company_attributes(self):
        rows = with_doc_idx(self.table("company_attributes"), ["row_id"])
        latest_by_key = {key_of(row): row for row in rows if row["name"] is not None}
        return [
            select_fields(row, ["row_id", "actionnaires"])
            | {
                c: clean_cell(latest_by_key.get(row["name_key"], {}).get(c))
                or NOT_FOUND
                for c in ("category", "legal_status")
            }
            for row in self.enrich_lookup()
        ]

    def enrichment_coverage(self):
        for key, n_rows in Counter(map(key_of, self.table("search_results"))).items():
            mention_flags = [
                any(extract_shareholder_names(row))
                for row in self.companies.get(key, [])
            ]
            outcomes = dict(
                not_listed=not mention_flags,
                found=any(mention_flags[-1:]),
                overwritten=any(mention_flags),
                no_mention=True,
            )
            if key is not None:
                outcome = next(filter(outcomes.get, outcomes))
                yield {
                    "name_key": key,
                    "n_source_rows": n_rows,
                    "n_lookup_rows": len(mention_flags),
                    "outcome": outcome,
                }

    def companies_by_shareholder(self):
        source_counts = Counter(map(key_of, self.table("search_results")))
        holdings = [
            (name, key)
            for key, rows in self.companies.items()
            for name in extract_shareholder_names(rows[-1])
            if name
        ]
        return [
            {
                "mention": name,
                "n_companies": len(pairs),
                "n_source_rows": sum(source_counts[key] for _, key in pairs),
            }
            | {"first_company": min(pairs)[1]}
            for name, pairs in group_rows(holdings, 0).items()
        ]

    def tokenize_documents(self):
        encoded = [
            (row, vocabulary().encode_ordinary(row["text"] or ""))
            for row in self.table("documents")
        ]
        return [
            select_fields(
                row, ["doc_id"], n_tokens=len(ids), token_ids=" ".join(map(str, ids))
            )
            for row, ids in encoded
        ]

    @cache
    def chunk_documents(self):
        columns = [
            "id",
            "row_id",
            "token_offset",
            "n_tokens",
            *METADATA_FIELDS,
            "actionnaires",
            "content",
        ]
        return [
            select_fields(row, columns) for row in chunks(self.row_documents, "row_id")
        ]

    def chunk_by_words(self):
        rows = self.table("documents")
        documents = [
            row | {"content": row["text"], "page_language": clean_cell(row["lang"])}
            for row in rows
        ]
        columns = [
            "id",
            "doc_id",
            "token_offset",
            "n_tokens",
            "page_language",
            "content",
        ]
        return [
            select_fields(row, columns)
            for row in chunks(documents, "doc_id", words)
            if len(row["content"].encode()) <= MAX_CONTENT_BYTES
        ]

    def chunk_with_overlap(self):
        columns = ["path", "token_offset", "suffix", "n_tokens", "content"]
        return [
            select_fields(row, columns)
            for row in chunks(self.reports, "path", overlap=64)
        ]

    def split_oversize_chunks(self):
        return [
            select_fields(row, ["path", "token_offset", "suffix", "n_tokens"])
            | {
                "n_bytes": n_bytes,
                "fits": n_bytes <= MAX_CONTENT_BYTES,
                "content": row["content"],
            }
            for row in chunks(self.reports, "path", words, size=8191)
            for n_bytes in [len(row["content"].encode())]
        ]

    def chunk_web_pages(self):
        documents = [
            row
            | {
                "content": build_content(row, ["html"]),
                "search_result_link": clean_cell(row["url"]),
            }
            for row in self.table("pages")
        ]
        columns = ["id", "page_id", "search_result_link", "n_tokens", "content"]
        return [select_fields(row, columns) for row in chunks(documents, "page_id")]

    @cached_property
    def table_chunks(self):
        return chunks(with_doc_idx(self.union_documents(), SOURCE_KEY), "doc_idx")

    def chunk_ids(self):
        columns = ["id", *SOURCE_KEY, "doc_idx", "token_offset", "suffix", "n_tokens"]
        return [select_fields(row, columns) for row in self.table_chunks]

    def drop_short_chunks(self):
        retained_ids = {row["id"] for row in self.table_chunks}
        all_chunks = chunks(
            with_doc_idx(self.union_documents(), SOURCE_KEY), "doc_idx", minimum=1
        )
        columns = [*SOURCE_KEY, "token_offset", "suffix", "n_tokens", "content"]
        return [
            select_fields(row, columns)
            for row in all_chunks
            if row["id"] not in retained_ids
        ]

    def dropped_content(self):
        rows = [
            row
            | {
                "source_path": row["source_file"],
                "kind": "csv",
                "content": build_content(row),
            }
            for row in self.table("search_results")
        ]
        for row in rows + self.reports:
            n_tokens = len(byte_pairs(row["content"]))
            reasons = {
                "empty": n_tokens == 0,
                "too_short": 0 < n_tokens < 50,
                "short_tail": n_tokens > 512 and 0 < n_tokens % 512 < 50,
            }
            for reason in filter(reasons.get, reasons):
                yield select_fields(
                    row,
                    SOURCE_KEY,
                    reason=reason,
                    n_tokens=n_tokens,
                    n_lost=n_tokens % 512,
                )

    def compare_chunk_sizes(self):
        tokenized_docs = [byte_pairs(row["content"]) for row in self.union_documents()]
        for size in (256, 512, 1024, 2048, 8191):
            chunk_rows = [
                chunk | {"document": n}
                for n, tokens in enumerate(tokenized_docs)
                for chunk in split_into_chunks(tokens, size)
            ]
            n_retained_tokens = sum(chunk["n_tokens"] for chunk in chunk_rows)
            yield {
                "chunk_size": size,
                "n_documents": len({chunk["document"] for chunk in chunk_rows}),
                "n_chunks": len(chunk_rows),
                "n_halved": len(
                    {
                        (chunk["document"], chunk["token_offset"])
                        for chunk in chunk_rows
                        if chunk["suffix"]
                    }
                ),
                "kept_tokens": n_retained_tokens,
                "lost_tokens": sum(map(len, tokenized_docs)) - n_retained_tokens,
                "embedding_calls": math.ceil(len(chunk_rows) / 250),
                "upload_calls": math.ceil(len(chunk_rows) / 500),
            }

    @cached_property
    def index(self):
        return sorted(self.table("index_chunks"), key=lambda row: row["id"])

    @cached_property
    def by_id(self):
        return {row["id"]: row for row in self.index}

    @cached_property
    def uploads(self):
        return [
            row
            for _, row in sorted(
                {row["upload_id"]: row for row in self.table("chunk_uploads")}.items()
            )
        ]

    @cached_property
    def winners(self):
        return upsert_loads(
            row for row in self.uploads if get_validation_status(row) == "ok"
        )

    def embed_chunks(self):
        vectors = [(row["id"], hashed(row["content"])) for row in self.index]
        return [
            {"id": key, "dim": int(dim), "weight": vector[dim]}
            for key, vector in vectors
            for dim in np.flatnonzero(vector)
        ]

    def backfill_embeddings(self):
        backfilled = {
            row["id"]: row
            for row in with_embeddings(
                r for r in self.index if r["embedding"] is None and r["content"]
            )
        }
        rows = upsert_loads(self.index, backfilled.values())
        return summarize_rows(
            [row | {"filled": row["id"] in backfilled} for row in rows],
            ["id", "content", "filled"],
        )

    def reuse_embeddings(self):
        embedded_rows = [
            row
            for row in self.index
            if row["content"] is not None and row["embedding"] is not None
        ]
        cached_by_content = {row["content"]: row for row in reversed(embedded_rows)}
        for row in self.winners:
            cached_row = (
                cached_by_content.get(row["content"], {})
                if row["embedding"] is None
                else {}
            )
            origin = (
                "own" if row["embedding"] else "reused" if cached_row else "missing"
            )
            vector = (cached_row or row)["embedding"]
            yield select_fields(
                row,
                ["id", "upload_id"],
                origin=origin,
                donor_id=cached_row.get("id"),
                embedding_l1=l1_norm(vector),
            )

    def embedding_batch_tokens(self):
        rows_to_embed = [
            row for row in self.index if row["embedding"] is None and row["content"]
        ]
        for start in range(0, len(rows_to_embed), 250):
            batch = rows_to_embed[start : start + 250]
            token_counts = [len(byte_pairs(row["content"])) for row in batch]
            yield {
                "batch_no": start // 250,
                "first_id": batch[0]["id"],
                "last_id": batch[-1]["id"],
                "n_chunks": len(batch),
                "n_tokens": sum(token_counts),
                "max_tokens": max(token_counts),
                "n_over_limit": sum(count > 8191 for count in token_counts),
            }

    def assign_batches(self):
        return [
            select_fields(row, ["upload_id", "id"], batch_no=n // 500, slot=n % 500)
            for n, row in enumerate(self.uploads)
        ]

    def resume_delivery(self):
        for n, row in enumerate(self.uploads):
            attempts = (n // 500 + 5) % 7 + 1
            outcome = {
                "attempts": attempts,
                "status": (
                    "delivered" if get_validation_status(row) == "ok" else "rejected"
                ),
            }
            yield select_fields(
                row,
                ["upload_id", "id"],
                batch_no=n // 500,
                run_no=1 + (attempts == 7),
                **outcome,
            )

    def create_or_reset_index(self):
        for field_no, name in enumerate([*TEXT_FIELDS, "embedding"]):
            is_vector = name == "embedding"
            yield {
                "field_name": name,
                "field_no": field_no,
                "field_type": "array<float>" if is_vector else "string",
                "is_key": name == "id",
                "filterable": name in FILTERS.values(),
                "searchable": is_vector or name == "content",
                "retrievable": not is_vector,
                "dimensions": 1536 if is_vector else None,
                "n_kept": sum(row[name] is not None for row in self.index),
                "n_left": 0,
            }

    def validate_uploads(self):
        return [
            select_fields(row, ["upload_id", "id"], verdict=get_validation_status(row))
            | {
                "content_bytes": (
                    None if row["content"] is None else len(row["content"].encode())
                )
            }
            | {
                "embedding_dims": (
                    None if row["embedding"] is None else len(row["embedding"])
                )
            }
            for row in self.uploads
        ]

    def upsert_index(self):
        return summarize_rows(upsert_loads(self.index, self.winners))

    def preview_upsert(self):
        latest_uploads = {row["id"]: row for row in self.winners}
        affected_doc_ids = {self._place(key)[0] for key in latest_uploads} - {None}
        for key in self.by_id.keys() | latest_uploads.keys():
            if key not in latest_uploads:
                effect = (
                    "leftover"
                    if self._place(key)[0] in affected_doc_ids
                    else "untouched"
                )
            elif key not in self.by_id:
                effect = "new"
            else:
                effect = (
                    "same"
                    if select_fields(latest_uploads[key], self.by_id[key])
                    == self.by_id[key]
                    else "changed"
                )
            yield {
                "id": key,
                "upload_id": latest_uploads.get(key, {}).get("upload_id"),
                "effect": effect,
            }

    @staticmethod
    def _place(chunk_id):
        match = re.fullmatch("doc_([0-9]+)_([0-9]+)(_[ab])*", chunk_id)
        return (match[1], int(match[2]), chunk_id) if match else (None, 0, chunk_id)

    def rebuild_index_with_backup(self):
        stores = {"backup": self.index, "live": self.winners}
        return [
            {"store": store} | row
            for store, rows in stores.items()
            for row in summarize_rows(rows)
        ]

    def index_completeness(self):
        return [
            {
                "field_name": name,
                "is_missing": value is None,
                "field_value": value or "",
                "n_chunks": len(rows),
                "n_with_content": sum(bool(row["content"]) for row in rows),
                "n_embedded": sum(row["embedding"] is not None for row in rows),
                "n_with_shareholders": sum(
                    row["actionnaires"] not in (None, "", NOT_FOUND) for row in rows
                ),
            }
            for name in FILTERS.values()
            for value, rows in group_rows(self.index, name).items()
        ]

    @property
    def queries(self):
        return self.table("search_queries")

    def fetch_by_key(self):
        keys = {row["id"] for row in self.table("relevance_labels")}
        return [
            {"id": key, "found": key in self.by_id}
            | select_fields(self.by_id.get(key, {}), TEXT_FIELDS[1:])
            for key in keys
        ]

    def _filtered(self, scores):
        def matches_filters(query, row):
            return all(
                query[column] in (None, row[field]) for column, field in FILTERS.items()
            )

        return {
            query["query_id"]: {
                key: score
                for key, score in scores.get(query["query_id"], {}).items()
                if matches_filters(query, self.by_id[key])
            }
            for query in self.queries
        }

    def filter_index(self):
        candidates = {
            q["query_id"]: self.by_id
            for q in self.queries
            if any(q[column] is not None for column in FILTERS)
        }
        matches = self._filtered(candidates)
        return [
            {"query_id": query_id} | select_fields(row, TEXT_FIELDS)
            for query_id, rows in matches.items()
            for row in rows.values()
        ]

    def build_postings(self):
        rows = compute_postings(self.index)
        doc_freq = Counter(row["term"] for row in rows)
        return [row | {"df": doc_freq[row["term"]]} for row in rows]

    @cached_property
    def keyword_scores(self):
        postings_by_term = group_rows(self.build_postings(), "term")
        n_chunks = len(self.index)
        total_length = sum(terms_of(row["content"]).total() for row in self.index)
        scores = defaultdict(Counter)
        for query in self.queries:
            for row in (
                row
                for term in terms_of(query["query_text"])
                for row in postings_by_term[term]
            ):
                idf = math.log(1 + (n_chunks - row["df"] + 0.5) / (row["df"] + 0.5))
                length_norm = 1.2 * (
                    0.25 + 0.75 * row["doc_len"] * n_chunks / total_length
                )
                scores[query["query_id"]][row["id"]] += (
                    idf * 2.2 * row["tf"] / (row["tf"] + length_norm)
                )
        return scores

    def fulltext_search(self):
        return rank_top_k(self.keyword_scores, 10)

    def stream_fulltext_search(self):
        return rank_top_k(self._filtered(self.keyword_scores), 10)

    def filtered_fulltext_search(self):
        return [
            hit | select_fields(self.by_id[hit["id"]], TEXT_FIELDS)
            for hit in self.stream_fulltext_search()
        ]

    def search_with_context(self):
        positions_by_doc = group_rows(map(self._place, self.by_id), 0)
        for hit in self.fulltext_search():
            position = self._place(hit["id"])
            keys = [
                None,
                *(
                    key
                    for _, _, key in (
                        sorted(positions_by_doc[position[0]])
                        if position[0]
                        else [position]
                    )
                ),
                None,
            ]
            context_ids = keys[keys.index(hit["id"]) - 1 :][:3]
            passage = "".join(
                self.by_id[key]["content"] or ""
                for key in context_ids
                if key is not None
            )
            yield select_fields(
                hit,
                ["query_id", "rank", "id"],
                previous_id=context_ids[0],
                next_id=context_ids[2],
                passage=passage,
            )

    @cached_property
    def vectors(self):
        return {
            row["id"]: row["embedding"]
            for row in self.index
            if is_valid_vector(row["embedding"])
        }

    @cached_property
    def vector_scores(self):
        return compute_cosine_scores(
            {
                q["query_id"]: q["embedding"]
                for q in self.queries
                if is_valid_vector(q["embedding"])
            },
            self.vectors,
        )

    @cached_property
    def text_scores(self):
        query_vectors = {
            q["query_id"]: vector
            for q in self.queries
            if (vector := hashed(q["query_text"])).any()
        }
        return compute_cosine_scores(
            query_vectors,
            {
                row["id"]: vector
                for row in self.index
                if (vector := hashed(row["content"])).any()
            },
        )

    def vector_search(self):
        return rank_top_k(self.vector_scores, 10)

    def filtered_vector_search(self):
        return rank_top_k(self._filtered(self.vector_scores), 10)

    def text_vector_search(self):
        return rank_top_k(self.text_scores, 10)

    @staticmethod
    def _places(scores):
        return {
            (hit["query_id"], hit["id"]): hit["rank"] for hit in rank_top_k(scores, 50)
        }

    def hybrid_search(self):
        rankings = {
            "keyword_rank": self._places(self.keyword_scores),
            "vector_rank": self._places(self.vector_scores),
        }
        rrf_scores = defaultdict(Counter)
        for ranks in rankings.values():
            for (query_id, key), rank in ranks.items():
                rrf_scores[query_id][key] += 1 / (60 + rank)
        return [
            hit
            | {
                name: ranks.get((hit["query_id"], hit["id"]))
                for name, ranks in rankings.items()
            }
            for hit in rank_top_k(rrf_scores, 10)
        ]

    def semantic_rerank(self):
        keyword_ranks = self._places(self.keyword_scores)
        scores = defaultdict(dict)
        for query_id, key in keyword_ranks:
            scores[query_id][key] = self.text_scores.get(query_id, {}).get(key, 0.0)
        return [
            hit | {"keyword_rank": keyword_ranks[hit["query_id"], hit["id"]]}
            for hit in rank_top_k(scores, 10)
        ]

    def rerank_with_hosted_model(self):
        return [hit | {"model": "offline-dry-run"} for hit in self.semantic_rerank()]

    @cached_property
    def grades(self):
        query_ids = {query["query_id"] for query in self.queries}
        labels = [
            row for row in self.table("relevance_labels") if row["grade"] is not None
        ]
        labels = [
            row
            for row in labels
            if row["query_id"] in query_ids and row["id"] in self.by_id
        ]
        return {
            (row["query_id"], row["id"]): row["grade"]
            for row in sorted(labels, key=lambda row: row["grade"])
        }

    def evaluate_retrieval(self):
        relevant = group_rows(
            (pair for pair, grade in self.grades.items() if grade > 0), 0
        )
        hits_by_method = {
            "fulltext": self.fulltext_search(),
            "vector": self.vector_search(),
            "hybrid": self.hybrid_search(),
        }
        for method, hits in hits_by_method.items():
            ranks = {(hit["query_id"], hit["id"]): hit["rank"] for hit in hits}
            for query_id, pairs in relevant.items():
                retrieved_grades = {
                    ranks[pair]: self.grades[pair] for pair in pairs if pair in ranks
                }
                ideal_grades = dict(
                    enumerate(sorted(map(self.grades.get, pairs), reverse=True)[:10], 1)
                )
                dcg = sum(
                    grade / math.log2(rank + 1)
                    for rank, grade in retrieved_grades.items()
                )
                ideal_dcg = sum(
                    grade / math.log2(rank + 1) for rank, grade in ideal_grades.items()
                )
                counts = {
                    "query_id": query_id,
                    "method": method,
                    "n_relevant": len(pairs),
                    "n_found": len(retrieved_grades),
                }
                yield counts | {
                    "ndcg": dcg / ideal_dcg,
                    "reciprocal_rank": 1 / min(retrieved_grades, default=math.inf),
                }

    @cached_property
    def corpus_chunks(self):
        return chunks(self.read_documents(), "doc_idx")

    def ingest_corpus_to_index(self):
        return [
            select_fields(row, TEXT_FIELDS, has_embedding=False)
            for row in self.corpus_chunks
        ]

    def ingest_corpus_with_embeddings(self):
        return summarize_rows(with_embeddings(self.corpus_chunks))

    def ingest_into_existing_index(self):
        documents = with_doc_idx(
            self._documents(self.scan_csv(), []), ["path", "row_no"]
        )
        return summarize_rows(upsert_loads(self.index, chunks(documents, "doc_idx")))

    def ingest_tables_to_index(self):
        return [select_fields(row, TEXT_FIELDS) for row in self.table_chunks]

    def resume_ingest_from_snapshot(self):
        return summarize_rows(with_embeddings(self.table_chunks))

    def ingest_with_added_fields(self):
        attributes = {row["row_id"]: row for row in self.enrich_company_attributes()}
        rows = upsert_loads(
            self.index,
            (chunk | attributes[chunk["row_id"]] for chunk in self.chunk_documents()),
        )
        return summarize_rows(rows, [*TEXT_FIELDS, "category", "legal_status"])

    def ingest_counts(self):
        documents = self.read_documents()
        yield {
            "n_files": sum(file["route"] in ("csv", "txt") for file in self.files),
            "n_csv_rows": len(self.scan_csv()),
            "n_documents": len(documents),
            "n_enriched": sum(
                row["actionnaires"] not in (None, "", NOT_FOUND) for row in documents
            ),
            "n_chunks": len(self.corpus_chunks),
            "content_bytes": sum(
                len(row["content"].encode()) for row in self.corpus_chunks
            ),
            "n_batches": math.ceil(len(self.corpus_chunks) / 500),
        }

    def ingest_from_settings(self):
        rows = chunks(with_doc_idx(self.scan_text(), ["path"]), "doc_idx", size=8191)
        return [
            select_fields(row, ["id", "filename", "content"], has_embedding=False)
            for row in rows
        ]

    def _reloaded(self, layout, initial_rows):
        records = with_doc_idx(
            self.snapshot_records(layout), ["modified_at", "path", "record_no"]
        )
        return summarize_rows(
            upsert_loads(
                initial_rows,
                (row for row in records if get_validation_status(row) == "ok"),
            )
        )

    def reload_json_snapshot(self):
        return self._reloaded("json", [])

    def reload_jsonl_snapshot(self):
        return self._reloaded("jsonl", self.index)

    def stream_json_to_index(self):
        return self._reloaded("json", self.index)

    def stream_jsonl_to_index(self):
        return self._reloaded("jsonl", [])

    def stream_corpus_to_index(self):
        documents = [
            row
            | {
                "ordinal": f"{hashlib.md5(row['path'].encode()).hexdigest()}-{row['row_no']}"
            }
            for row in self.read_documents()
        ]
        return [select_fields(row, TEXT_FIELDS) for row in chunks(documents, "ordinal")]

    def ingest_and_search(self):
        index = [
            select_fields(row, [*TEXT_FIELDS, "embedding"])
            for row in with_embeddings(upsert_loads(self.corpus_chunks, self.winners))
        ]
        queries = [
            query | {"embedding": np.float32(hashed(query["query_text"]))}
            for query in self.queries
        ]
        expected = ExpectedResults(
            self.data_dir, index_chunks=index, search_queries=queries
        )
        scores_by_method = {
            "fulltext": expected._filtered(expected.keyword_scores),
            "vector": expected._filtered(expected.vector_scores),
        }
        scores_by_method["semantic"] = defaultdict(dict)
        for query_id, key in self._places(scores_by_method["fulltext"]):
            scores_by_method["semantic"][query_id][key] = expected.text_scores.get(
                query_id, {}
            ).get(key, 0.0)
        return [
            select_fields(hit, ["query_id"], method=method)
            | hit
            | select_fields(expected.by_id[hit["id"]], ["actionnaires", "content"])
            for method, scores in scores_by_method.items()
            for hit in rank_top_k(scores, 10)
        ]

    def ingest_corpus_to_receiver(self, batch_size=500):
        rows = chunks(
            self.read_documents(),
            "doc_idx",
            lambda text: byte_pairs(text, "byte_bpe_multi_50k"),
        )
        return [
            select_fields(
                row,
                TEXT_FIELDS,
                embedding_l1=l1_norm(np.float32(hashed(row["content"], 768))),
            )
            | {"batch_no": n // batch_size, "slot": n % batch_size}
            | simulate_delivery(n // batch_size, is_valid=True)
            for n, row in enumerate(
                sorted(
                    rows,
                    key=lambda row: (row["doc_idx"], row["token_offset"], row["id"]),
                )
            )
        ]

    def stream_snapshots_to_receiver(self, batch_size=500):
        records = self.snapshot_records("json") + self.snapshot_records("jsonl")
        deliveries = [
            select_fields(row, ["path", "record_no", "id"])
            | simulate_delivery(
                row["record_no"] // batch_size, get_validation_status(row) == "ok"
            )
            for row in with_doc_idx(records, ["modified_at", "path", "record_no"])
        ]
        latest_delivered = {
            row["id"]: row for row in deliveries if row["status"] == "delivered"
        }
        return [
            row | {"is_current": latest_delivered.get(row["id"]) is row}
            for row in deliveries
        ]

    def finish_ingest_after_outages(self, embedding_batch_size=250, batch_size=500):
        rows = sorted(
            self.corpus_chunks,
            key=lambda row: (row["doc_idx"], row["token_offset"], row["id"]),
        )
        embedding_batch_by_text = {
            text: n // embedding_batch_size
            for n, text in enumerate(dict.fromkeys(row["content"] for row in rows))
        }
        return [
            select_fields(
                row,
                ["id", "content"],
                embedding_l1=l1_norm(row["embedding"]),
                batch_no=n // batch_size,
            )
            | {
                "embedded_in": 1 + (embedding_batch_by_text[row["content"]] % 3 == 0),
                "delivered_in": 2 + (n // batch_size % 3 == 0),
            }
            for n, row in enumerate(with_embeddings(rows))
        ]

    def merge_runs_into_index(self):
        records = self.snapshot_records("json") + self.snapshot_records("jsonl")
        valid_records = (
            row
            for row in records
            if get_validation_status(row) == "ok"
            and self._place(row["id"])[0] is not None
        )
        latest_records = {
            (row["path"], row["id"]): row for row in valid_records
        }.values()
        existing_ordinals = {self._place(key)[0] for key in self.by_id} - {None}
        start_ordinal = max(map(int, existing_ordinals), default=-1) + 1
        new_ordinals = {}
        rows = [row | {"path": None, "old_id": None} for row in self.index]
        for row in sorted(
            latest_records, key=lambda row: (row["path"], row["record_no"])
        ):
            ordinal = new_ordinals.setdefault(
                (row["path"], self._place(row["id"])[0]),
                start_ordinal + len(new_ordinals),
            )
            rows.append(
                row
                | {
                    "id": re.sub("[0-9]+", str(ordinal), row["id"], count=1),
                    "old_id": row["id"],
                }
            )
        return summarize_rows(rows, ["id", "path", "old_id", *TEXT_FIELDS[1:]])

    def search_across_indexes(self):
        corpus = [
            select_fields(row, [*TEXT_FIELDS, "embedding"])
            for row in with_embeddings(self.corpus_chunks)
        ]
        embedded_queries = [
            query | {"embedding": np.float32(hashed(query["query_text"]))}
            for query in self.queries
        ]
        indexes = {
            "archive": (self.index, self.queries),
            "corpus": (corpus, embedded_queries),
        }
        combined_rows, vector_ranks = [], {}
        for name, (rows, queries) in indexes.items():
            prefixed_rows = [row | {"id": f"{name} {row['id']}"} for row in rows]
            index_results = ExpectedResults(
                self.data_dir, index_chunks=prefixed_rows, search_queries=queries
            )
            combined_rows = combined_rows + prefixed_rows
            vector_ranks = vector_ranks | self._places(
                index_results._filtered(index_results.vector_scores)
            )
        combined_results = ExpectedResults(self.data_dir, index_chunks=combined_rows)
        rankings = {
            "keyword_rank": self._places(
                combined_results._filtered(combined_results.keyword_scores)
            ),
            "vector_rank": vector_ranks,
        }
        rrf_scores = defaultdict(Counter)
        for ranks in rankings.values():
            for (query_id, key), rank in ranks.items():
                rrf_scores[query_id][key] += 1 / (60 + rank)
        return [
            select_fields(hit, ["query_id", "rank"])
            | dict(
                zip(["index_name", "id"], hit["id"].split(" ", 1)), score=hit["score"]
            )
            | {
                name: ranks.get((hit["query_id"], hit["id"]))
                for name, ranks in rankings.items()
            }
            | select_fields(combined_results.by_id[hit["id"]], ["content"])
            for hit in rank_top_k(rrf_scores, 10)
        ]

    def after_uploads(self):
        index = [
            select_fields(row, [*TEXT_FIELDS, "embedding"])
            for row in upsert_loads(self.index, self.winners)
        ]
        return ExpectedResults(self.data_dir, index_chunks=index)

    def sync_from(self, previous_state):
        before, after = (
            {row["id"]: row for row in state.stream_corpus_to_index()}
            for state in (previous_state, self)
        )
        known_texts = {row["content"] for row in before.values()}
        current_by_id = {row["id"]: row for row in with_embeddings(after.values())}
        for key in before.keys() | after.keys():
            old, new = before.get(key), after.get(key)
            action = (
                "deleted"
                if not new
                else "added" if not old else "kept" if old == new else "updated"
            )
            is_embedded = bool(new) and new["content"] not in known_texts
            (summary,) = summarize_rows(
                [current_by_id.get(key, {})], ["actionnaires", "content"]
            )
            yield {"id": key, "action": action, "embedded": is_embedded} | summary

    def stream_enriched_chunks(self):
        return summarize_rows(
            with_embeddings(self.chunk_documents()),
            ["id", *METADATA_FIELDS, "actionnaires", "content"],
        )

    def stream_shareholder_lookup(self):
        return [
            select_fields(row, ["name_key", "actionnaires", "row_id"])
            for row in self.lookup_last_wins()
        ]

    stream_upsert_index = upsert_index

    def stream_postings_refresh(self):
        return compute_postings(upsert_loads(self.index, self.winners))

    def stream_upload_progress(self):
        uploads_by_day = group_rows(
            self.uploads,
            lambda row: (
                row["saved_at"].date().isoformat() if row["saved_at"] else "unknown"
            ),
        )
        for day, rows in uploads_by_day.items():
            valid_rows = [row for row in rows if get_validation_status(row) == "ok"]
            yield {
                "saved_day": day,
                "n_uploads": len(rows),
                "n_refused": len(rows) - len(valid_rows),
                "n_embedded": sum(row["embedding"] is not None for row in valid_rows),
                "content_bytes": sum(
                    len((row["content"] or "").encode()) for row in valid_rows
                ),
            }

"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = [
    *"row size count start end kind value token position digest version weight taken place group order".split(),
    *"anchor rank band score lang_pred shard slot epoch item_id words _salt _range _key_hash".split(),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_document(doc_id, text, lang=None, source=None):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def with_edge_case_ids(rows):
    """Return the rows plus an exact duplicate, a duplicate id with different text and a row with a null id."""
    return [*rows, rows[0], rows[1] | {"text": ""}, rows[0] | {"doc_id": None}]


def make_documents_df(spark, rows):
    """Create a documents DataFrame with an extra column for each name in ``CLASHING_COLUMNS``."""
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    )


def write_documents(spark, data_dir, rows):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)

"""Chunk ID format and row validation rules required by the search index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chunkmill.functions.vectors import has_invalid_element
from chunkmill.schema import EMBEDDING_DIMENSIONS, MAX_CONTENT_BYTES

ACCEPTED = "ok"

_NUMBERED_ID = r"\Adoc_([0-9]++)_0*([0-9]+)(?:_[ab])*+\z"


def build_chunk_id(ordinal: Column, token_offset: Column, suffix: Column) -> Column:
    """Build ``doc_<ordinal>_<token offset>``, suffixed with ``_a`` or ``_b`` for each time the window was halved."""
    return F.concat(
        F.lit("doc_"),
        ordinal.cast("string"),
        F.lit("_"),
        token_offset.cast("string"),
        suffix,
    )


def extract_doc_ordinal(chunk_id: Column) -> Column:
    """Extract the document ordinal from a chunk ID verbatim, or null if the ID has another format."""
    return F.nullif(F.regexp_extract(chunk_id, _NUMBERED_ID, 1), F.lit(""))


def extract_token_offset(chunk_id: Column) -> Column:
    """Extract the token offset without leading zeros. It stays a string because it may overflow a numeric type."""
    return F.regexp_extract(chunk_id, _NUMBERED_ID, 2)


def validate_chunk(dimensions: int = EMBEDDING_DIMENSIONS) -> Column:
    """Validate ``id``, ``content`` and ``embedding``, returning the rejection reason or ``ACCEPTED``."""
    return (
        F.when(F.col("id").isNull() | (F.col("id") == ""), "missing_id")
        .when(F.octet_length("content") > MAX_CONTENT_BYTES, "content_too_long")
        .when(F.array_size("embedding") != dimensions, "wrong_width")
        .when(has_invalid_element(F.col("embedding")), "bad_value")
        .otherwise(ACCEPTED)
    )

"""Schemas for source rows, the search index and the input tables."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

# Source export columns, and the subsets used for document content and metadata.
CONTENT_FIELDS = ("search_result_snippet", "page_description", "page_content")
METADATA_FIELDS = ("search_result_title", "search_result_link", "page_language")
SOURCE_FIELDS = (
    "name",
    "search_result_title",
    "search_result_link",
    *CONTENT_FIELDS,
    "page_language",
)

# The corpus is French: ``actionnaires`` holds a company's shareholders, or this "not found" placeholder.
NOT_FOUND = "Non trouvé"

# Index and embedding model limits, and batch sizes (rows per remote call).
MAX_CONTENT_BYTES = 32_766
EMBEDDING_DIMENSIONS = 1_536
MAX_MODEL_TOKENS = 8_191
EMBED_BATCH_SIZE = 250
UPLOAD_BATCH_SIZE = 500


def index_field(
    name: str,
    *,
    is_key: bool = False,
    filterable: bool = False,
    searchable: bool = False,
    retrievable: bool = True,
    dimensions: int | None = None,
) -> StructField:
    """Build a text field for the index, or a vector field if ``dimensions`` is given.

    The attributes are stored as column metadata, which is persisted with every version of the index.
    """
    attributes = dict(
        is_key=is_key,
        filterable=filterable,
        searchable=searchable,
        retrievable=retrievable,
    )
    if dimensions is None:
        return StructField(name, StringType(), metadata=attributes)
    return StructField(
        name, ArrayType(FloatType()), metadata={**attributes, "dimensions": dimensions}
    )


INDEX = StructType(
    [
        index_field("id", is_key=True),
        index_field("search_result_title", filterable=True),
        index_field("search_result_link", filterable=True),
        index_field("page_language", filterable=True),
        index_field("actionnaires"),
        index_field("filename", filterable=True),
        index_field("content", searchable=True),
        index_field(
            "embedding",
            searchable=True,
            retrievable=False,
            dimensions=EMBEDDING_DIMENSIONS,
        ),
    ]
)
TEXT_FIELDS = tuple(field.name for field in INDEX if field.dataType == StringType())


def with_embedding_metadata(
    schema: StructType, dimensions: int, model: str | None = None
) -> StructType:
    """Return the index schema with ``dimensions`` and, if given, ``model`` in the embedding field's metadata."""
    embedding_field = index_field(
        "embedding", searchable=True, retrievable=False, dimensions=dimensions
    )
    embedding_field.metadata |= {"model": model} if model else {}
    return StructType(
        [
            embedding_field if field.name == embedding_field.name else field
            for field in schema
        ]
    )


def get_embedding_model(schema: StructType) -> str | None:
    return schema["embedding"].metadata.get("model")


def get_embedding_dimensions(schema: StructType) -> int:
    """Return the embedding dimensions declared in the schema, defaulting to ``EMBEDDING_DIMENSIONS``."""
    return schema["embedding"].metadata.get("dimensions", EMBEDDING_DIMENSIONS)


# Input table schemas. Streaming reads require them, and batch reads avoid inferring them from file footers.
_CHUNK_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in INDEX
)
SEARCH_RESULTS_SCHEMA = "row_id long, source_file string, " + ", ".join(
    f"{name} string" for name in SOURCE_FIELDS
)
SHAREHOLDER_RESULTS_SCHEMA = "row_id long, name string, results string"
TEXT_REPORTS_SCHEMA = "path string, body string"
FILES_SCHEMA = "path string, modified_at timestamp, body binary"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
PAGES_SCHEMA = "page_id long, url string, html string"
CHUNK_UPLOADS_SCHEMA = f"upload_id long, saved_at timestamp, {_CHUNK_COLUMNS}"
SEARCH_QUERIES_SCHEMA = (
    "query_id long, query_text string, embedding array<float>, "
    "filter_title string, filter_link string, filter_language string, filter_filename string"
)
RELEVANCE_LABELS_SCHEMA = "query_id long, id string, grade int"

"""Settings-driven entry point for the full ingest, upload-only and streaming upload modes."""

from __future__ import annotations

import fnmatch
import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chunkmill.cluster import new_folder
from chunkmill.operators.chunking import BpeTokenizer, ChunkRule, split_into_chunks
from chunkmill.operators.delivery import Delivery, HostedIndex, Receiver, require_sent
from chunkmill.operators.documents import (
    FILE_ORDER,
    to_numbered_documents,
    with_row_text,
)
from chunkmill.operators.embedding import (
    EmbeddingConfig,
    HashingEmbedder,
    HostedEmbedder,
)
from chunkmill.operators.enrichment import enrich, build_shareholder_lookup
from chunkmill.operators.indexing import (
    validate_and_deduplicate_uploads,
    guard_against_loss,
    require_valid,
)
from chunkmill.plans.outside_index import deliver_chunks, deliver_snapshots
from chunkmill.remote import NO_QUOTA, Endpoint, Quota, RetryPolicy
from chunkmill.schema import (
    CONTENT_FIELDS,
    EMBED_BATCH_SIZE,
    EMBEDDING_DIMENSIONS,
    INDEX,
    MAX_MODEL_TOKENS,
    METADATA_FIELDS,
    UPLOAD_BATCH_SIZE,
    index_field,
    get_embedding_dimensions,
    with_embedding_metadata,
)
from chunkmill.sources.corpus import (
    CORPUS_TABLE,
    EXTENSIONS,
    LOOKUP_PATH,
    READERS,
    Reader,
    read_records,
    route_files,
)
from chunkmill.sources.files import list_files
from chunkmill.sources.keyed_table import KeyedTable
from chunkmill.sources.snapshots import (
    JSON,
    JSONL,
    RECORD_ORDER,
    list_snapshot_files,
    read_snapshot,
    read_snapshot_records,
    write_snapshot,
)
from chunkmill.streaming.uploads import stream_snapshots

log = logging.getLogger(__name__)

# Index only text files, using the largest chunk size the embedding model supports.
LONG_REPORT_SETTINGS = {
    "CHUNK_TOK": "8191",
    "SUPPORTED_EXTENSIONS": " .txt",
    "USE_JSONL": "TRUE",
    "EMBED_BEFORE_UPLOAD": "yes",  # Only 'true' enables a flag, so nothing is embedded.
}


@dataclass(frozen=True)
class Settings:
    """Input, processing and output settings for a run. Reports and streaming checkpoints go to ``output_path``.

    A relative ``lookup_path`` identifies lookup files within the corpus; an absolute one points outside it. If
    ``receiver`` is set, chunks are sent there instead of to the table at ``index_path``. Vector dimensions come
    from ``embedding`` if set, otherwise from ``dimensions``.
    """

    input_path: str
    snapshot_path: str
    index_path: str
    output_path: str
    input_pattern: str = "*"
    lookup_path: str = LOOKUP_PATH
    extensions: Sequence[str] = EXTENSIONS
    readers: Mapping[str, Reader] = field(default_factory=READERS.copy)
    content_fields: Sequence[str] = CONTENT_FIELDS
    metadata_fields: Sequence[str] = METADATA_FIELDS
    rule: ChunkRule = ChunkRule()
    tokenizer: BpeTokenizer = BpeTokenizer()
    embedding: EmbeddingConfig | None = None
    layout: str = JSON
    save_snapshot: bool = True
    recreate_index: bool = True
    upload_only: bool = False
    streaming: bool = False
    dimensions: int = EMBEDDING_DIMENSIONS
    receiver: Receiver | None = None
    upload_batch_size: int = UPLOAD_BATCH_SIZE
    receiver_quota: Quota = NO_QUOTA
    retry: RetryPolicy = RetryPolicy()
    min_kept_share: float = 0.0

    def __post_init__(self) -> None:
        if self.rule.size > MAX_MODEL_TOKENS:
            raise ValueError(
                f"the window size must be from 1 to {MAX_MODEL_TOKENS}, not {self.rule.size}"
            )
        if self.dimensions < 1 or self.upload_batch_size < 1:
            raise ValueError(
                "the vector width and the upload batch size must be positive"
            )

    @property
    def index_schema(self) -> StructType:
        """The standard index schema, plus a filterable field for each additional metadata field."""
        extra_fields = [
            index_field(name, filterable=True)
            for name in self.metadata_fields
            if name not in INDEX.names
        ]
        schema = StructType([*INDEX, *extra_fields])
        return (
            self.embedding.index_for(schema)
            if self.embedding
            else with_embedding_metadata(schema, self.dimensions)
        )

    @classmethod
    def from_text(cls, values: Mapping[str, str]) -> Settings:
        """Parse settings from strings such as environment variables. Only 'true' (case-insensitive) enables a flag."""

        def parse_flag(name: str, default: bool) -> bool:
            return values[name].lower() == "true" if name in values else default

        def parse_list(name: str, default: Sequence[str]) -> Sequence[str]:
            return (
                tuple(filter(None, map(str.strip, values[name].split(","))))
                if name in values
                else default
            )

        def parse_endpoint(url_key: str, prefix: str) -> Endpoint | None:
            key_variable = values.get(f"{prefix}_KEY_VARIABLE")
            key_header = values.get(f"{prefix}_KEY_HEADER")
            return (
                Endpoint(values[url_key], key_variable, key_header)
                if url_key in values
                else None
            )

        if "OUTPUT_PATH" not in values or (
            "INPUT_PATH" not in values and not parse_flag("UPLOAD_ONLY", False)
        ):
            raise ValueError(
                "a run needs OUTPUT_PATH, and INPUT_PATH unless it is upload-only"
            )
        tokenizer = BpeTokenizer(values.get("VOCABULARY", BpeTokenizer.vocabulary))
        batch_size = int(values.get("EMBED_BATCH", EMBED_BATCH_SIZE))
        dimensions = int(values.get("EMBEDDING_DIMENSIONS", EMBEDDING_DIMENSIONS))
        embedder = HashingEmbedder(dimensions)
        if endpoint := parse_endpoint("EMBEDDING_URL", "EMBEDDING"):
            quota = Quota(
                int(values.get("EMBEDDING_TASKS", 0)) or None,
                float(values.get("EMBEDDING_REQUESTS_PER_MINUTE", "inf")),
                float(values.get("EMBEDDING_TOKENS_PER_MINUTE", "inf")),
            )
            model = values.get("EMBEDDING_MODEL_NAME", "")
            embedder = HostedEmbedder(
                endpoint, model, dimensions, quota, tokenizer, max_inputs=batch_size
            )
        receiver = None
        if endpoint := parse_endpoint("RECEIVER_URL", "RECEIVER"):
            receiver = HostedIndex(
                endpoint, parse_endpoint("RECEIVER_RECREATE_URL", "RECEIVER")
            )
            if parse_flag("RECREATE_INDEX", True) and not receiver.recreating_service:
                raise ValueError(
                    "a receiver needs RECEIVER_RECREATE_URL unless RECREATE_INDEX is off"
                )
        return cls(
            input_path=values.get("INPUT_PATH", ""),
            snapshot_path=values.get(
                "SNAPSHOT_PATH", f"{values['OUTPUT_PATH']}/snapshot"
            ),
            index_path=values.get("INDEX_PATH", f"{values['OUTPUT_PATH']}/index"),
            output_path=values["OUTPUT_PATH"],
            input_pattern=values.get("INPUT_PATTERN", "*"),
            lookup_path=values.get("LOOKUP_PATH", LOOKUP_PATH),
            extensions=parse_list("SUPPORTED_EXTENSIONS", EXTENSIONS),
            content_fields=parse_list("CONTENT_FIELDS", CONTENT_FIELDS),
            metadata_fields=parse_list("METADATA_FIELDS", METADATA_FIELDS),
            rule=ChunkRule(
                size=int(values.get("CHUNK_TOK", ChunkRule.size)),
                overlap=int(values.get("CHUNK_OVER", ChunkRule.overlap)),
                min_tokens=int(values.get("MIN_CHUNK_TOK", ChunkRule.min_tokens)),
            ),
            tokenizer=tokenizer,
            embedding=(
                EmbeddingConfig(embedder, batch_size)
                if parse_flag("EMBED_BEFORE_UPLOAD", False)
                else None
            ),
            layout=JSONL if parse_flag("USE_JSONL", False) else JSON,
            save_snapshot=parse_flag("SAVE_CHUNKS_LOCALLY", True),
            recreate_index=parse_flag("RECREATE_INDEX", True),
            upload_only=parse_flag("UPLOAD_ONLY", False),
            streaming=parse_flag("UPLOAD_STREAMING", False),
            dimensions=dimensions,
            receiver=receiver,
            upload_batch_size=int(values.get("BATCH_UPLOAD", UPLOAD_BATCH_SIZE)),
            receiver_quota=Quota(
                int(values.get("RECEIVER_TASKS", 0)) or None,
                float(values.get("RECEIVER_REQUESTS_PER_MINUTE", "inf")),
            ),
            min_kept_share=float(values.get("MIN_KEPT_SHARE", 0)),
        )


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run the configured mode. Returns the index, or each row's delivery status if a receiver is set.

    Raises ``UnfinishedWorkError`` if any texts remain unembedded or batches unsent; rerun to resume.
    """
    snapshot_path = settings.snapshot_path
    layout = settings.layout
    output_dir = settings.output_path
    schema = settings.index_schema
    recreate = settings.recreate_index
    # Each (snapshot, layout, target) combination has its own checkpoint, so a new target gets a full load.
    target = (
        settings.index_path
        if settings.receiver is None
        else Delivery(settings.receiver).target
    )
    stream_dir = f"{output_dir}/stream-{hashlib.sha256(repr((snapshot_path, layout, target)).encode()).hexdigest()[:16]}"

    if settings.receiver is not None:
        quota = settings.receiver_quota
        delivery = Delivery(
            settings.receiver,
            schema,
            recreate,
            settings.upload_batch_size,
            settings.retry,
            quota,
        )
        if settings.upload_only:
            upload_dir = stream_dir if settings.streaming else f"{output_dir}/upload"
            return require_sent(
                deliver_snapshots(
                    spark,
                    snapshot_path,
                    layout,
                    delivery,
                    upload_dir,
                    settings.streaming,
                )
            )
        snapshot = (snapshot_path, layout) if settings.save_snapshot else None
        return require_sent(
            deliver_chunks(
                _chunk_corpus(spark, settings),
                settings.embedding,
                snapshot,
                delivery,
                output_dir,
            )
        )

    index = KeyedTable(spark, settings.index_path, schema)
    if not recreate:
        schema = index.schema
    guard = None
    if settings.upload_only:
        files = list_snapshot_files(spark, snapshot_path, layout, required=True)
        if settings.streaming:
            stream_snapshots(snapshot_path, layout, index, stream_dir, recreate)
            return index.read()
        records = read_snapshot_records(
            files, layout, f"{output_dir}/broken_files", schema
        )
        chunks = validate_and_deduplicate_uploads(
            records,
            RECORD_ORDER,
            f"{output_dir}/failure_log",
            get_embedding_dimensions(schema),
        )
        guard = guard_against_loss(
            index,
            [f"{output_dir}/broken_files", f"{output_dir}/failure_log"],
            settings.min_kept_share,
        )
    else:
        if settings.embedding:
            settings.embedding.require_match(schema)
        chunks = _chunk_corpus(spark, settings)
        if settings.embedding:
            chunks = settings.embedding.add_durably(
                chunks, output_dir, for_snapshot=settings.save_snapshot
            )
        if settings.save_snapshot:
            n_saved = write_snapshot(chunks, snapshot_path, layout, schema)
            log.info("%d chunks were saved in %s", n_saved, snapshot_path)
            chunks = read_snapshot(spark, snapshot_path, layout, schema)
        chunks = require_valid(chunks.to(schema), get_embedding_dimensions(schema))

    n_loaded = index.replace(chunks, guard) if recreate else index.upsert(chunks)
    log.info("%d rows were loaded into %s", n_loaded, index.path)
    return index.read()


def _chunk_corpus(spark: SparkSession, settings: Settings) -> DataFrame:
    settings.tokenizer.require_vocabulary(spark)
    content_fields = settings.content_fields
    metadata_fields = settings.metadata_fields
    is_lookup = F.col("route") == "lookup"
    should_read = is_lookup | F.col("path").rlike(
        rf"\A{fnmatch.translate(settings.input_pattern)}"
    )
    relative_lookup_path = settings.lookup_path.removeprefix(
        f"{settings.input_path.rstrip('/')}/"
    )
    files = list_files(spark, settings.input_path)
    records = read_records(
        route_files(
            files, settings.extensions, relative_lookup_path, settings.readers
        ).filter(should_read),
        f"{settings.output_path}/unreadable_files",
        settings.readers,
        content_fields,
        metadata_fields,
        prepare=partial(
            with_row_text,
            content_fields=content_fields,
            metadata_fields=metadata_fields,
        ),
    )

    lookup_rows = records.filter(is_lookup)
    if settings.lookup_path.startswith("/") or ":/" in settings.lookup_path:
        try:
            lookup_files = route_files(
                list_files(spark, settings.lookup_path),
                extensions=(),
                lookup_path=".csv",
            )
            lookup_rows = read_records(
                lookup_files, f"{settings.output_path}/unreadable_lookup_files"
            )
        except FileNotFoundError:
            log.warning(
                "there is no lookup at %s, so no shareholders will be found",
                settings.lookup_path,
            )

    source_rows = records.filter(~is_lookup)
    numbered_docs = to_numbered_documents(
        source_rows, FILE_ORDER, content_fields, metadata_fields
    )
    documents = enrich(numbered_docs, build_shareholder_lookup(lookup_rows, FILE_ORDER))
    return split_into_chunks(
        documents, F.col("doc_idx"), settings.rule, settings.tokenizer
    )


def ingest_from_settings(
    spark: SparkSession, data_dir: str, values: Mapping[str, str] | None = None
) -> DataFrame:
    """Ingest the corpus in ``data_dir`` using string-valued settings, defaulting to ``LONG_REPORT_SETTINGS``."""
    default_paths = {
        "INPUT_PATH": f"{data_dir}/{CORPUS_TABLE}",
        "OUTPUT_PATH": new_folder(spark, "ingest-settings"),
    }
    index = run(
        spark,
        Settings.from_text(
            default_paths | dict(LONG_REPORT_SETTINGS if values is None else values)
        ),
    )
    return index.select(
        "id",
        "filename",
        "content",
        F.col("embedding").isNotNull().alias("has_embedding"),
    )

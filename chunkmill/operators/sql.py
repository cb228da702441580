"""DuckDB reference queries that tests use to cross-check the jobs that can be expressed in SQL.

Each input table is exposed as a view of the same name. DuckDB converts case one character at a time, so the
few multi-character or context-dependent Unicode case mappings are handled explicitly.
"""

_SPACES = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_BLANK = f"'[{_SPACES}]*'"
_NAN = f"'(?i)[{_SPACES}]*nan[{_SPACES}]*'"
_FIELDS = "search_result_title, search_result_link, page_language, actionnaires, filename, content"


def _strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{_SPACES}]+|[{_SPACES}]+$', '', 'g')"


def _valid_or_null(column: str) -> str:
    return f"if(regexp_full_match({column}, {_BLANK}) OR regexp_full_match({column}, {_NAN}), NULL, {column})"


def _extract_terms(text: str) -> str:
    final_sigma = rf"regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return rf"regexp_extract_all(lower(replace({final_sigma}, 'İ', 'i' || chr(775))), '[\pL\pN]+')"


def _l1_norm(vector: str) -> str:
    total = f"list_sum([abs(x::DOUBLE) FOR x IN {vector} IF isfinite(x)])"
    return f"if({vector} IS NULL, NULL, coalesce({total}, 0)) AS embedding_l1"


def index_summary(index: str) -> str:
    return f"SELECT id, {_FIELDS}, {_l1_norm('embedding')} FROM {index}"


CELL_VALIDITY = f"""
SELECT source_file, field_name,
       count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (regexp_full_match(cell, {_BLANK})) AS n_blank,
       count(*) FILTER (regexp_full_match(cell, {_NAN})) AS n_nan,
       count({_valid_or_null("cell")}) AS n_valid
FROM search_results UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
    name, search_result_title, search_result_link, search_result_snippet, page_description, page_content, page_language
))
GROUP BY ALL
"""

COLLAPSED_REPORTS = f"""
SELECT path, trim(regexp_replace(body, '[{_SPACES}]+', ' ', 'g'), ' ') AS content,
       length(body) - length(content) AS n_removed
FROM text_reports
"""

VALID_METADATA = f"""
SELECT row_id, {_valid_or_null("search_result_title")} AS search_result_title,
       {_valid_or_null("search_result_link")} AS search_result_link, {_valid_or_null("page_language")} AS page_language
FROM search_results
"""

NAME_KEYS = f"""
SELECT name, upper(replace({_strip_whitespace("name")}, 'ß', 'SS')) AS name_key,
       count(*) FILTER (is_source) AS n_source_rows, count(*) FILTER (NOT is_source) AS n_lookup_rows
FROM (SELECT name, true AS is_source FROM search_results UNION ALL SELECT name, false FROM shareholder_results)
WHERE name IS NOT NULL
GROUP BY name
"""


def _word_pieces(texts_sql: str, chunk_size: int) -> str:
    return f"""
WITH RECURSIVE words AS (
    SELECT key, regexp_extract_all({_strip_whitespace("text")}, '[{_SPACES}]*[^{_SPACES}]+') AS tokens FROM ({texts_sql})
), halved AS (
    SELECT key, start::INT AS token_offset, '' AS suffix, tokens[start + 1 : start + {chunk_size}] AS tokens
    FROM (SELECT *, unnest(range(0, len(tokens) - 49, {chunk_size})) AS start FROM words)
    UNION ALL
    SELECT key, token_offset, suffix || mark,
           CASE mark WHEN '_a' THEN tokens[: len(tokens) // 2] ELSE tokens[len(tokens) // 2 + 1 :] END
    FROM (
        SELECT *, unnest(['_a', '_b']) AS mark FROM halved
        WHERE len(tokens) > 1 AND strlen(array_to_string(tokens, '')) > 32766
    )
), pieces AS (
    SELECT key, token_offset, suffix, len(tokens)::INT AS n_tokens, array_to_string(tokens, '') AS content,
           strlen(content) <= 32766 AS fits
    FROM halved
)"""


WORD_CHUNKS = f"""
{_word_pieces("SELECT doc_id AS key, text FROM documents", 512)}
SELECT 'doc_' || doc_id || '_' || token_offset || suffix AS id, doc_id, token_offset, n_tokens,
       {_valid_or_null("lang")} AS page_language, content
FROM pieces JOIN documents ON key = doc_id
WHERE fits
"""

_REPORT_TEXTS = r"SELECT path AS key, regexp_replace(body, '\r\n?', chr(10), 'g') AS text FROM text_reports"
SPLIT_WINDOWS = f"""
{_word_pieces(_REPORT_TEXTS, 8191)}
SELECT key AS path, token_offset, suffix, n_tokens, strlen(content) AS n_bytes, fits, content
FROM pieces
WHERE fits OR n_tokens = 1
"""

VALIDATED_UPLOADS = """(
SELECT DISTINCT ON (upload_id) *, CASE
    WHEN coalesce(id, '') = '' THEN 'missing_id'
    WHEN strlen(content) > 32766 THEN 'content_too_long'
    WHEN len(embedding) <> 1536 THEN 'wrong_width'
    WHEN len([x FOR x IN embedding IF isfinite(x)]) <> 1536 THEN 'bad_value'
    ELSE 'ok' END AS verdict
FROM chunk_uploads
)"""
_LATEST_VALID_UPLOADS = f"(SELECT DISTINCT ON (id) * FROM {VALIDATED_UPLOADS} WHERE verdict = 'ok' ORDER BY id, upload_id DESC)"
MERGED_INDEX = f"(FROM index_chunks ANTI JOIN {_LATEST_VALID_UPLOADS} USING (id) UNION ALL BY NAME FROM {_LATEST_VALID_UPLOADS})"
_NUMBERED_ID = "'^doc_([0-9]+)_([0-9]+)(_[ab])*$'"
_DOC_ORDINAL = f"nullif(regexp_extract(id, {_NUMBERED_ID}, 1), '')"

UPLOAD_VALIDATION_RESULTS = f"""
SELECT upload_id, id, verdict, strlen(content) AS content_bytes, len(embedding)::INT AS embedding_dims
FROM {VALIDATED_UPLOADS}
"""

UPSERTED_INDEX = index_summary(MERGED_INDEX)

BACKUP_AND_LIVE_INDEX = f"""
SELECT 'backup' AS store, * FROM ({index_summary("index_chunks")})
UNION ALL
SELECT 'live', * FROM ({index_summary(_LATEST_VALID_UPLOADS)})
"""

UPSERT_EFFECTS = f"""
WITH stored AS (SELECT id, row({_FIELDS}, embedding) AS fields FROM index_chunks),
     uploaded AS (SELECT id, upload_id, row({_FIELDS}, embedding) AS fields FROM {_LATEST_VALID_UPLOADS})
SELECT id, upload_id, CASE
    WHEN stored.id IS NULL THEN 'new'
    WHEN uploaded.fields IS NOT DISTINCT FROM stored.fields THEN 'same'
    WHEN upload_id IS NOT NULL THEN 'changed'
    WHEN {_DOC_ORDINAL} IN (SELECT {_DOC_ORDINAL} FROM uploaded) THEN 'leftover'
    ELSE 'untouched' END AS effect
FROM stored FULL JOIN uploaded USING (id)
"""

INDEX_COMPLETENESS = """
SELECT field_name, value IS NULL AS is_missing, coalesce(value, '') AS field_value, count(*) AS n_chunks,
       count(*) FILTER (content <> '') AS n_with_content, count(embedding) AS n_embedded,
       count(*) FILTER (actionnaires NOT IN ('', 'Non trouvé')) AS n_with_shareholders
FROM index_chunks
UNPIVOT INCLUDE NULLS (value FOR field_name IN (search_result_title, search_result_link, page_language, filename))
GROUP BY ALL
"""

REUSED_EMBEDDINGS = f"""
WITH donors AS (SELECT DISTINCT ON (content) * FROM index_chunks WHERE embedding IS NOT NULL ORDER BY content, id)
SELECT u.id, upload_id,
       CASE WHEN u.embedding IS NOT NULL THEN 'own' WHEN d.id IS NOT NULL THEN 'reused' ELSE 'missing' END AS origin,
       d.id AS donor_id, {_l1_norm("coalesce(u.embedding, d.embedding)")}
FROM {_LATEST_VALID_UPLOADS} u LEFT JOIN donors d ON d.content = if(u.embedding IS NULL, u.content, NULL)
"""

_NUMBERED_UPLOADS = f"(SELECT *, row_number() OVER (ORDER BY upload_id) - 1 AS place FROM {VALIDATED_UPLOADS})"
UPLOAD_BATCHES = f"SELECT upload_id, id, place // 500 AS batch_no, (place % 500)::INT AS slot FROM {_NUMBERED_UPLOADS}"

RESUMED_DELIVERY = f"""
SELECT upload_id, id, place // 500 AS batch_no, if(batch_no % 7 = 1, 2, 1) AS run_no,
       ((batch_no + 5) % 7 + 1)::INT AS attempts, if(verdict = 'ok', 'delivered', 'rejected') AS status
FROM {_NUMBERED_UPLOADS}
"""

FETCHED_CHUNKS = f"""
SELECT id, index_chunks.id IS NOT NULL AS found, {_FIELDS}
FROM (SELECT DISTINCT id FROM relevance_labels) LEFT JOIN index_chunks USING (id)
"""

_FILTER_PREDICATE = """
    (filter_title IS NULL OR filter_title = search_result_title)
    AND (filter_link IS NULL OR filter_link = search_result_link)
    AND (filter_language IS NULL OR filter_language = page_language)
    AND (filter_filename IS NULL OR filter_filename = filename)
"""

FILTERED_CHUNKS = f"""
SELECT query_id, id, {_FIELDS}
FROM search_queries JOIN index_chunks ON {_FILTER_PREDICATE}
WHERE coalesce(filter_title, filter_link, filter_language, filter_filename) IS NOT NULL
"""


def build_postings_sql(index: str) -> str:
    return f"""
SELECT term, id, count(*)::INT AS tf, (sum(count(*)) OVER (PARTITION BY id))::INT AS doc_len
FROM (SELECT id, unnest({_extract_terms("content")}) AS term FROM {index})
GROUP BY term, id
"""


def _build_top_k_sql(scores_sql: str, k: int, extra_columns: str = "") -> str:
    rank = "(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id))::INT"
    return f"SELECT query_id, {rank} AS rank, id, score {extra_columns} FROM ({scores_sql}) QUALIFY rank <= {k}"


def _build_filtered_scores_sql(scores_sql: str) -> str:
    return f"""
SELECT query_id, id, score, {_FIELDS}
FROM ({scores_sql}) JOIN search_queries USING (query_id) JOIN index_chunks USING (id)
WHERE {_FILTER_PREDICATE}
"""


POSTINGS = f"SELECT *, count(*) OVER (PARTITION BY term) AS df FROM ({build_postings_sql('index_chunks')})"

_KEYWORD_SCORES = f"""
WITH postings AS (
    SELECT *, (SELECT count(*) FROM index_chunks) AS n, sum(tf) OVER () AS total_length FROM ({POSTINGS})
), asked AS (
    SELECT DISTINCT query_id, unnest({_extract_terms("query_text")}) AS term FROM search_queries
)
SELECT query_id, id, round(sum(
    ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_len / (total_length / n)))
), 6) AS score
FROM postings JOIN asked USING (term)
GROUP BY query_id, id
"""
KEYWORD_HITS = _build_top_k_sql(_KEYWORD_SCORES, 10)
FILTERED_KEYWORD_HITS = _build_top_k_sql(
    _build_filtered_scores_sql(_KEYWORD_SCORES), 10, f", {_FIELDS}"
)

PASSAGES = f"""
WITH neighbours AS (
    SELECT id, lag(id) OVER document AS previous_id, lead(id) OVER document AS next_id,
           concat(lag(content) OVER document, content, lead(content) OVER document) AS passage
    FROM index_chunks
    WINDOW document AS (
        PARTITION BY coalesce({_DOC_ORDINAL}, 'id ' || id)
        ORDER BY try_cast(regexp_extract(id, {_NUMBERED_ID}, 2) AS HUGEINT), id
    )
)
SELECT query_id, rank, id, previous_id, next_id, passage FROM ({KEYWORD_HITS}) JOIN neighbours USING (id)
"""

_IS_VALID_EMBEDDING = """
    len(embedding) = 1536 AND len([x FOR x IN embedding IF isfinite(x)]) = 1536
    AND len([x FOR x IN embedding IF x <> 0]) > 0
"""
_COSINE_SCORES = f"""
SELECT query_id, id, round(list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]), 6) AS score
FROM (FROM search_queries WHERE {_IS_VALID_EMBEDDING}) q, (FROM index_chunks WHERE {_IS_VALID_EMBEDDING}) c
"""
NEAREST_CHUNKS = _build_top_k_sql(_COSINE_SCORES, 10)
FILTERED_NEAREST_CHUNKS = _build_top_k_sql(
    _build_filtered_scores_sql(_COSINE_SCORES), 10
)

_FUSED_SCORES = f"""
WITH k AS ({_build_top_k_sql(_KEYWORD_SCORES, 50)}), v AS ({_build_top_k_sql(_COSINE_SCORES, 50)})
SELECT query_id, id, k.rank AS keyword_rank, v.rank AS vector_rank,
       round(coalesce(1 / (60 + k.rank), 0) + coalesce(1 / (60 + v.rank), 0), 6) AS score
FROM k FULL JOIN v USING (query_id, id)
"""
HYBRID_HITS = _build_top_k_sql(_FUSED_SCORES, 10, ", keyword_rank, vector_rank")

"""DuckDB SQL equivalents of full pipeline runs, where expressible, used as a reference implementation in tests."""

from chunkmill.schema import TEXT_FIELDS

_TEXTS = ", ".join(TEXT_FIELDS[1:])
_DOCUMENT_NUMBER = "nullif(regexp_extract(id, '^doc_([0-9]+)_[0-9]+(_[ab])*$', 1), '')"

# DuckDB's JSON parser accepts NaN and trailing commas, so this query only rejects files malformed in other ways.
MERGED_RUNS = rf"""
WITH files AS (
    SELECT path, CASE
        WHEN path LIKE '%.jsonl' THEN [
            CASE WHEN json_valid(line) THEN line::JSON END
            FOR line IN regexp_split_to_array(body, '[\r\n]') IF regexp_matches(line, '[^ \t]')
        ]
        WHEN try(json_type(body)) = 'ARRAY' THEN try(json_extract(body, '$[*]'))
    END AS objects
    FROM snapshot_files WHERE path LIKE '%.json' OR path LIKE '%.jsonl'
), objects AS (
    SELECT path, unnest(objects) AS object, unnest(range(len(objects))) AS record_no FROM files
), sound AS (
    FROM objects
    QUALIFY bool_and(
        coalesce(json_type(object) = 'OBJECT', false)
        AND coalesce(json_type(object, 'embedding'), 'NULL') IN ('NULL', 'ARRAY')
    ) OVER (PARTITION BY path)
), records AS (
    SELECT path, record_no, {", ".join(f"object ->> '{name}' AS {name}" for name in TEXT_FIELDS)},
           try_cast(object ->> 'embedding' AS FLOAT[]) AS embedding
    FROM sound
), winners AS (
    SELECT DISTINCT ON (path, id) *, {_DOCUMENT_NUMBER} AS document
    FROM records
    WHERE document IS NOT NULL AND coalesce(strlen(content) <= 32766, true)
      AND coalesce(len(embedding) = 1536 AND len([x FOR x IN embedding IF isfinite(x)]) = 1536, true)
    ORDER BY path, id, record_no DESC
), numbered AS (
    SELECT path, document, row_number() OVER (ORDER BY path, min(record_no))
           + (SELECT coalesce(max({_DOCUMENT_NUMBER}::HUGEINT), -1) FROM index_chunks) AS number
    FROM winners GROUP BY path, document
), merged AS (
    SELECT id, NULL::VARCHAR AS path, NULL::VARCHAR AS old_id, {_TEXTS}, embedding FROM index_chunks
    UNION ALL
    SELECT regexp_replace(id, '[0-9]+', number::VARCHAR), path, id, {_TEXTS}, embedding
    FROM winners JOIN numbered USING (path, document)
)
SELECT * EXCLUDE (embedding), list_sum([abs(x::DOUBLE) FOR x IN embedding]) AS embedding_l1 FROM merged
"""

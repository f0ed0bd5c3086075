-- Every raw row with its top-level values read in each possible way, as maps by key.
WITH pairs AS (
    SELECT *, [
        {'name': k, 'kind': json_type(doc, '/' || k), 'text': json_extract_string(doc, '/' || k)}
        FOR k IN list_distinct(json_keys(doc))
    ] AS fields
    FROM raw_documents
)
SELECT
    *,
    map_from_entries([(f.name, f.kind) FOR f IN fields]) AS kinds,
    map_from_entries([
        (f.name, f.text) FOR f IN fields IF f.kind IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    ]) AS texts,
    map_from_entries([
        (f.name, try_cast(f.text AS BIGINT)) FOR f IN fields IF regexp_full_match(f.text, '-?\d+')
    ]) AS integers,
    map_from_entries([
        (f.name, try_cast(f.text AS DOUBLE))
        FOR f IN fields IF regexp_full_match(f.text, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
    ]) AS doubles,
    map_from_entries([(f.name, f.text = 'true') FOR f IN fields IF f.kind = 'BOOLEAN']) AS booleans,
    map_from_entries([
        (f.name, try_cast(f.text AS DATE))
        FOR f IN fields IF regexp_full_match(f.text, '\d{4}-\d\d-\d\d') AND f.text >= '0001'
    ]) AS dates
FROM pairs

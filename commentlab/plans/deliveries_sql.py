"""DuckDB SQL equivalents of the queries in ``plans.deliveries``."""

from commentlab.plans.shared_sql import (
    COMMENT_COLUMNS,
    PARSED_COMMENT_DUMP,
    PARSED_LABEL_DUMP,
    LABELED_PAIRS,
    analyzed,
    json_records,
)

BUILD_LABELED_CORPUS = f"""
SELECT input_id, label, label_b, label_c, {COMMENT_COLUMNS}, terms AS sanitized_text
FROM {analyzed(LABELED_PAIRS)}"""

INFER_DUMP_SCHEMA = f"""
WITH RECURSIVE nodes (field_path, parents, value) AS (
    SELECT NULL::VARCHAR, []::VARCHAR[], record::JSON
    FROM {json_records("comment_lines")} WHERE record IS NOT NULL
    UNION ALL
    SELECT CASE json_type(value) WHEN 'ARRAY' THEN field_path || '[]'
            ELSE concat_ws('.', field_path, name) END,
        list_append(parents, field_path), child
    FROM (
        SELECT *, unnest(json_keys(value)) AS name,
            unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS child
        FROM nodes)),
kinds AS (
    SELECT field_path, parents, CASE json_type(value)
        WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN 'struct' WHEN 'VARCHAR' THEN 'string'
        WHEN 'UBIGINT' THEN if(TRY_CAST(value::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint')
        ELSE lower(json_type(value)) END AS kind
    FROM nodes WHERE field_path IS NOT NULL),
paths AS (
    SELECT field_path,
        CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS data_type,
        count(*) AS present, count(kind) AS filled
    FROM kinds GROUP BY field_path)
SELECT * FROM paths WHERE field_path NOT IN (
    SELECT below FROM (SELECT field_path AS below, unnest(parents) AS field_path FROM kinds)
    JOIN paths USING (field_path) WHERE data_type = 'string')"""

MERGE_COMMENT_DUMP = f"""
SELECT {COMMENT_COLUMNS},
    CASE WHEN stored THEN 'unchanged'
        WHEN bool_or(stored) OVER (PARTITION BY id) THEN 'updated' ELSE 'inserted' END AS action
FROM (
    SELECT {COMMENT_COLUMNS}, true AS stored, 0 AS line_id FROM comments
    UNION ALL
    SELECT {COMMENT_COLUMNS}, false, line_id FROM {PARSED_COMMENT_DUMP}
    WHERE id IS NOT NULL AND retrieved_on IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY retrieved_on DESC, stored DESC, line_id DESC) = 1"""

_ALL_PAIRS = f"""(
    SELECT id, retrieved_on, body, label, l.is_new OR c.is_new AS added
    FROM (SELECT input_id, label, false AS is_new FROM comment_labels
          UNION ALL SELECT input_id, label, true FROM {PARSED_LABEL_DUMP}) l
    JOIN (SELECT id, retrieved_on, body, false AS is_new FROM comments
          UNION ALL SELECT id, retrieved_on, body, true FROM {PARSED_COMMENT_DUMP}) c
    ON input_id = id)"""

REFRESH_LABELED_CORPUS = f"""
SELECT id, retrieved_on, label, terms AS sanitized_text, added FROM {analyzed(_ALL_PAIRS)}"""

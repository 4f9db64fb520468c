WITH wanted AS (
    SELECT dataset, unnest((SELECT list(expected_columns) FROM expected_columns), recursive := true)
    FROM (SELECT DISTINCT dataset FROM table_columns)
), found AS (
    SELECT dataset, lower(column_name) AS folded, upper(trim(data_type)) AS text,
        regexp_extract(text, '^[A-Z_]*') AS head
    FROM table_columns
    QUALIFY row_number() OVER (PARTITION BY dataset, folded ORDER BY column_no DESC) = 1
)
SELECT wanted.dataset, column_name,
    CASE
        WHEN head IN ('VARCHAR', 'TEXT', 'STRING', 'CHAR') THEN 'STRING'
        WHEN head IN ('INT', 'INTEGER', 'BIGINT', 'SMALLINT', 'TINYINT') THEN 'INTEGER'
        WHEN regexp_full_match(text, '(NUMBER|DECIMAL)\(\d+,0\)') THEN 'INTEGER'
        WHEN head IN ('FLOAT', 'DOUBLE', 'REAL', 'NUMBER', 'DECIMAL') THEN 'FLOAT'
        WHEN head LIKE 'TIMESTAMP%' THEN 'TIMESTAMP'
        WHEN head IN ('VARIANT', 'OBJECT', 'ARRAY') THEN 'VARIANT'
        WHEN head IN ('BOOL', 'BOOLEAN') THEN 'BOOLEAN'
        WHEN head IN ('DATE', 'TIME') THEN head
        ELSE text
    END AS current_family,
    CASE
        WHEN current_family IS NULL THEN CASE WHEN is_nullable THEN 'addable' ELSE 'blocked' END
        WHEN current_family <> type_family THEN 'mismatched'
        ELSE 'fine'
    END AS verdict
FROM wanted LEFT JOIN found ON found.dataset = wanted.dataset AND folded = lower(column_name)

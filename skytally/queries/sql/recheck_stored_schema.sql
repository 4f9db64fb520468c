WITH stored AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'BIGINT' THEN 'INTEGER' WHEN 'DOUBLE' THEN 'FLOAT'
            ELSE column_type END AS family
    FROM (DESCRIBE observations)
), runs AS (
    SELECT unnest([1, 2]) AS run_no, * FROM expected_columns
)
SELECT run_no, column_name,
    coalesce(family, CASE WHEN run_no = 2 AND is_nullable THEN type_family END) AS stored_family,
    CASE WHEN stored_family = type_family THEN 'fine' WHEN stored_family IS NOT NULL THEN 'mismatched'
        WHEN is_nullable THEN 'addable' ELSE 'blocked' END AS verdict,
    filled_rows
FROM runs LEFT JOIN stored USING (column_name) LEFT JOIN {{ensure_table}} USING (column_name)

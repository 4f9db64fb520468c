WITH present AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM observations) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
), added AS (
    SELECT *, (SELECT count(*) FROM observations) AS row_count
    FROM expected_columns ANTI JOIN present USING (column_name)
    WHERE is_nullable
)
SELECT column_name, false AS was_added, (SELECT count(*) FROM observations) AS row_count, filled_rows,
    NULL::BIGINT AS default_rows
FROM present
UNION ALL
SELECT column_name, true, row_count,
    CASE WHEN default_text IS NULL THEN 0 ELSE row_count END,
    CASE WHEN default_text IS NOT NULL THEN row_count END
FROM added

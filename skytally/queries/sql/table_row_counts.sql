SELECT 'staged_record_count' AS metric, count(*)::DOUBLE AS gauge_value FROM staged_records
UNION ALL
SELECT 'fact_row_count', count(*) FROM observations

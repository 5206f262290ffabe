-- Null and NaN values counted for each column.
WITH cells AS (
    SELECT coalesce(COLUMNS(*)::VARCHAR, 'nan') IN ('nan', '-nan') FROM daily_train
)
SELECT
    column_name,
    count(*) FILTER (is_missing) AS missing_count,
    missing_count / count(*) AS missing_rate,
    CASE
        WHEN column_name = 'sale_amount' AND missing_count > 0 THEN 'missing_target'
        WHEN missing_rate > 0.5 THEN 'mostly_missing'
        ELSE 'ok'
    END AS finding
FROM (UNPIVOT cells ON COLUMNS(*) INTO NAME column_name VALUE is_missing)
GROUP BY column_name

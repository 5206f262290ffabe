-- The clock hours and weekdays of highest and lowest mean amount.
WITH hours AS (
    SELECT dt, sale_amount AS y FROM hourly_train WHERE NOT isnan(sale_amount)
),
by_hour AS (
    SELECT hour(dt)::INT AS bucket, avg(y) AS avg_sales FROM hours GROUP BY ALL
),
by_day AS (
    SELECT (isodow(dt) - 1)::INT AS bucket, avg(y) AS avg_sales FROM hours GROUP BY ALL
)
(SELECT 'peak_hour' AS extreme, * FROM by_hour ORDER BY avg_sales DESC, bucket LIMIT 1)
UNION ALL (SELECT 'lowest_hour', * FROM by_hour ORDER BY avg_sales, bucket LIMIT 1)
UNION ALL (SELECT 'busiest_day', * FROM by_day ORDER BY avg_sales DESC, bucket LIMIT 1)
UNION ALL (SELECT 'quietest_day', * FROM by_day ORDER BY avg_sales, bucket LIMIT 1)

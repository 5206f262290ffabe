-- The ten highest percentages of out slots among products with more than 50 slots.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
)
SELECT
    product_id,
    count(*) AS total_hours,
    count(*) FILTER (token = '0') AS stockout_hours,
    100 * stockout_hours / total_hours AS stockout_rate
FROM slots
GROUP BY product_id
HAVING total_hours > 50
ORDER BY stockout_rate DESC, product_id NULLS LAST
LIMIT 10

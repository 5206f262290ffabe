-- The five highest percentages of out slots among stores with more than 100 slots.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
)
SELECT
    store_id, city_id,
    count(*) AS total_hours,
    count(*) FILTER (token = '0') AS stockout_hours,
    100 * stockout_hours / total_hours AS stockout_rate
FROM slots
GROUP BY store_id, city_id
HAVING total_hours > 100
ORDER BY stockout_rate DESC, store_id NULLS LAST, city_id NULLS LAST
LIMIT 5

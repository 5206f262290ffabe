-- Pairs whose in slots beat the average posting while over 20% of their slots are out.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
)
SELECT
    store_id, product_id,
    avg(y) FILTER (token = '1') AS avg_sales_in_stock,
    count(*) FILTER (token = '0') / count(*) AS stockout_rate
FROM slots
GROUP BY ALL
HAVING stockout_rate > 0.2 AND avg_sales_in_stock > (SELECT avg(sale_amount) FROM raw_sales_data)

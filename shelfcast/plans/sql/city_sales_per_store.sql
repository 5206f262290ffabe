-- The mean of each city's store totals.
WITH stores AS (
    SELECT city_id, store_id, sum(sale_amount) AS sold FROM raw_sales_data GROUP BY ALL
)
SELECT city_id, avg(sold) AS avg_sales_per_store
FROM stores
GROUP BY ALL

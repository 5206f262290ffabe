-- The ten store and city pairs with the highest totals.
SELECT store_id, city_id, sum(sale_amount) AS total_sales
FROM raw_sales_data
GROUP BY ALL
ORDER BY total_sales DESC NULLS FIRST, store_id NULLS LAST, city_id NULLS LAST
LIMIT 10

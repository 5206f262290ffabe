-- The ten highest mean amounts among products with more than 50 postings.
SELECT product_id, avg(sale_amount) AS avg_hourly_sales
FROM raw_sales_data
GROUP BY ALL
HAVING count(*) > 50
ORDER BY avg_hourly_sales DESC NULLS FIRST, product_id NULLS LAST
LIMIT 10

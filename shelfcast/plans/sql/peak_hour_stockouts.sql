-- The ten products with the most out slots on postings from hours of above-average amounts.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
),
peaks AS (
    SELECT DISTINCT hours_sale
    FROM raw_sales_data
    QUALIFY avg(sale_amount) OVER (PARTITION BY hours_sale) > avg(sale_amount) OVER ()
)
SELECT product_id, count(*) AS stockout_hours
FROM slots SEMI JOIN peaks USING (hours_sale)
WHERE token = '0'
GROUP BY ALL
ORDER BY stockout_hours DESC, product_id NULLS LAST
LIMIT 10

-- Statistics of the chain's hourly totals.
WITH chain_hours AS (
    SELECT sum(sale_amount) AS sold FROM raw_sales_data GROUP BY dt, hours_sale
)
SELECT
    avg(sold) AS avg_sales_per_hour,
    count(*) FILTER (sold = 0) AS zero_sales_hours,
    count(*) FILTER (sold > 0) AS non_zero_sales_hours
FROM chain_hours

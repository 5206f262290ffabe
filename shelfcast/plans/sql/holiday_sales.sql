-- The mean of the chain's hourly totals per holiday flag.
WITH chain_hours AS (
    SELECT dt, hours_sale, holiday_flag, sum(sale_amount) AS sold FROM raw_sales_data GROUP BY ALL
)
SELECT holiday_flag, avg(sold) AS avg_hourly_sales
FROM chain_hours
GROUP BY ALL

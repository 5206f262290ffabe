-- Total sales per hour of the day and per weekday, Sunday 0.
SELECT 'hour_of_day' AS dimension, hours_sale AS bucket, sum(sale_amount) AS total_sales
FROM raw_sales_data
GROUP BY ALL
UNION ALL
SELECT 'day_of_week', dayofweek(dt)::INT, sum(sale_amount)
FROM raw_sales_data
GROUP BY ALL

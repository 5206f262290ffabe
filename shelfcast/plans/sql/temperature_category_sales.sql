-- Mean amount per first-level category and temperature band.
WITH filed AS (
    SELECT first_category_id AS category_id, avg_temperature AS degrees, sale_amount
    FROM raw_sales_data
    WHERE first_category_id IS NOT NULL
)
SELECT
    category_id,
    CASE
        WHEN degrees < 0 THEN 'Below 0°C'
        WHEN degrees BETWEEN 0 AND 10 THEN '0–10°C'
        WHEN degrees BETWEEN 11 AND 20 THEN '11–20°C'
        ELSE '21°C+'
    END AS temp_range,
    avg(sale_amount) AS avg_sales
FROM filed
GROUP BY ALL

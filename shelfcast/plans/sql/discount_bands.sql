-- Postings and sales per discount range.
WITH banded AS (
    SELECT
        sale_amount AS y,
        CASE
            WHEN discount = 0 THEN '0%'
            WHEN discount >= 1 AND discount <= 10 THEN '1–10%'
            WHEN discount >= 11 AND discount <= 20 THEN '11–20%'
            ELSE '21%+'
        END AS discount_range
    FROM raw_sales_data
)
SELECT discount_range, count(*) AS total_hours, avg(y) AS avg_sales, sum(y) AS total_sales
FROM banded
GROUP BY ALL

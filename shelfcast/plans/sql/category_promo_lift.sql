-- The discount lift of pooled categories that were counted more than 100 times.
WITH filed AS (
    SELECT *, unnest([first_category_id, second_category_id, third_category_id]) AS category_id
    FROM raw_sales_data
)
SELECT
    category_id,
    avg(sale_amount) FILTER (discount > 0) AS avg_sales_with_discount,
    avg(sale_amount) FILTER (discount = 0) AS avg_sales_without_discount,
    avg_sales_with_discount - avg_sales_without_discount AS promo_lift
FROM filed
GROUP BY category_id
HAVING count(category_id) > 100

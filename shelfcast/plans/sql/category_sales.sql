-- Total sales per category number, whatever its level.
WITH filed AS (
    SELECT *, unnest([first_category_id, second_category_id, third_category_id]) AS category_id
    FROM raw_sales_data
)
SELECT category_id, sum(sale_amount) AS total_sales
FROM filed
WHERE category_id IS NOT NULL
GROUP BY ALL

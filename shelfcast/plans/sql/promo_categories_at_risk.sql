-- Pooled categories with a positive discount lift and over 20% of their slots out.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
),
filed AS (
    SELECT *, unnest([first_category_id, second_category_id, third_category_id]) AS category_id
    FROM slots
)
SELECT
    category_id,
    avg(y) FILTER (discount > 0) - avg(y) FILTER (discount = 0) AS promo_sales_lift,
    count(*) FILTER (token = '0') / count(*) AS stockout_rate,
    sum(y) AS total_sales
FROM filed
WHERE category_id IS NOT NULL
GROUP BY category_id
HAVING promo_sales_lift > 0 AND stockout_rate > 0.2

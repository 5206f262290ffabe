-- The extent of the postings. A category number used at several levels counts once.
WITH filed AS (
    SELECT *, unnest([first_category_id, second_category_id, third_category_id]) AS category_id
    FROM raw_sales_data
)
SELECT
    count(DISTINCT store_id) AS total_stores,
    count(DISTINCT city_id) AS total_cities,
    min(dt) AS start_date,
    max(dt) AS end_date,
    count(DISTINCT product_id) AS total_products,
    (SELECT count(DISTINCT category_id) FROM filed) AS total_categories,
    sum(sale_amount) AS total_sales_volume
FROM raw_sales_data

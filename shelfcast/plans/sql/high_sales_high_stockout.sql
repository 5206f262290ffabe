-- Dashboard rows above the average in sales and above 20% in stockouts.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
)
SELECT
    store_id, city_id, management_group_id,
    sum(y) AS total_sales,
    count(*) FILTER (token = '0') / count(*) AS stockout_rate
FROM slots
GROUP BY store_id, city_id, management_group_id
QUALIFY total_sales > avg(total_sales) OVER () AND stockout_rate > 0.2

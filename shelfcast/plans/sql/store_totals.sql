-- The dashboard per store, with each amount shared among its posting's slots.
WITH vectors AS (
    SELECT *, regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+') AS tokens
    FROM raw_sales_data
),
slots AS (
    SELECT *, sale_amount / len(tokens) AS y, unnest(tokens) AS token
    FROM vectors
)
SELECT
    store_id,
    count(DISTINCT dt) AS active_days,
    count(*) AS total_store_hours,
    sum(y) AS total_sales,
    avg(y) AS avg_sales_per_hour,
    count(*) FILTER (y > 0) / count(*) AS sales_activity_rate,
    count(*) FILTER (token = '0') AS stockout_hours,
    count(*) FILTER (token = '0') / count(*) AS stockout_rate,
    sum(if(token = '0', y, 0)) AS sales_during_stockout,
    count(*) FILTER (y > 0) AS hours_with_sales,
    avg(y) FILTER (discount > 0) AS avg_sales_with_discount,
    avg(y) FILTER (discount = 0) AS avg_sales_without_discount,
    stddev_samp(y) AS sales_volatility
FROM slots
GROUP BY ALL

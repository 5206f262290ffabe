-- The category view per level, with each amount shared among its posting's slots.
WITH vectors AS (
    SELECT *, regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+') AS tokens
    FROM raw_sales_data
),
slots AS (
    SELECT *, sale_amount / len(tokens) AS y, unnest(tokens) AS token
    FROM vectors
),
filed AS (
    SELECT
        * EXCLUDE (tokens),
        unnest([1, 2, 3]) AS category_level,
        unnest([first_category_id, second_category_id, third_category_id]) AS category_id
    FROM slots
)
SELECT
    category_level, category_id,
    count(DISTINCT store_id) AS stores_covered,
    count(*) AS total_category_hours,
    sum(y) AS total_sales,
    avg(y) AS avg_sales_per_hour,
    stddev_samp(y) AS sales_volatility,
    count(*) FILTER (token = '0') AS stockout_hours,
    count(*) FILTER (token = '0') / count(*) AS stockout_rate,
    sum(if(token = '0', y, 0)) AS lost_sales_due_to_stockout,
    avg(y) FILTER (discount > 0) AS avg_sales_with_discount,
    avg(y) FILTER (discount = 0) AS avg_sales_without_discount,
    avg_sales_with_discount - avg_sales_without_discount AS promo_sales_lift,
    avg(y) FILTER (precpt > 0) AS avg_sales_rainy,
    avg(y) FILTER (precpt = 0) AS avg_sales_clear,
    avg_sales_rainy - avg_sales_clear AS weather_sales_impact,
    avg(y) FILTER (holiday_flag = 1) AS avg_sales_holiday,
    avg(y) FILTER (holiday_flag = 0) AS avg_sales_non_holiday
FROM filed
WHERE category_id IS NOT NULL
GROUP BY category_level, category_id

-- The rhythm view with true shares as rates, from a row for every stock slot.
WITH vectors AS (
    SELECT *, regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+') AS tokens
    FROM raw_sales_data
),
slots AS (
    SELECT *, sale_amount AS y, unnest(tokens) AS token, (generate_subscripts(tokens, 1) - 1)::INT AS hour_of_day
    FROM vectors
)
SELECT
    hour_of_day,
    dayofweek(dt)::INT AS day_of_week,
    month(dt)::INT AS month,
    (isodow(dt) >= 6 IS TRUE)::INT AS is_weekend,
    count(*) AS total_hours,
    sum(y) AS total_sales,
    avg(y) AS avg_sales_per_hour,
    count(*) FILTER (y > 0) / count(*) AS activity_rate,
    count(*) FILTER (token = '0') AS stockout_hours,
    count(*) FILTER (token = '0') / count(*) AS stockout_rate,
    total_sales / total_hours AS sales_load_index,
    count(*) FILTER (y > 0) AS busy_hours,
    avg(precpt) AS avg_precipitation,
    avg(avg_temperature) AS avg_temperature,
    count(*) FILTER (holiday_flag = 1) / count(*) AS holiday_frequency,
    count(*) FILTER (discount > 0) / count(*) AS promo_frequency,
    if(
        avg_sales_per_hour > 1000,
        if(stockout_rate > 0.2, 'High Pressure', 'High Demand'),
        if(stockout_rate > 0.2, 'Inventory Risk', 'Normal')
    ) AS operational_mode
FROM slots
GROUP BY 1, 2, 3, 4

-- Periods whose every slot is out while the mean amount is above 1000.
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
    avg(y) AS avg_sales_per_hour,
    1::DOUBLE AS stockout_rate,
    'High Pressure' AS operational_mode
FROM slots
GROUP BY 1, 2, 3
HAVING avg(y) > 1000 AND bool_and(token = '0')

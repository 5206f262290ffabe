-- The percentage of out slots at each position of the vector.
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
    count(*) AS total_hours,
    count(*) FILTER (token = '0') AS stockout_hours,
    100 * stockout_hours / total_hours AS stockout_rate
FROM slots
GROUP BY hour_of_day

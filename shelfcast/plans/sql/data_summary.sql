-- The daily training table described in one row, with the number of usable evaluation lines.
WITH well_formed AS (
    SELECT f
    FROM (
        SELECT
            [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line_text, ',')] AS f,
            '([+-]?\d+)?,' AS whole,
            '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?,' AS fraction,
            '(\d{4}-\d\d-\d\d)?,' AS iso_date,
            '(\[ *([+-]?\d+( +[+-]?\d+)*)? *\])?,' AS flags
        FROM daily_eval_lines
        WHERE line_no > 1
    )
    WHERE regexp_full_match(
        array_to_string(f, ',') || ',',
        concat(repeat(whole, 7), iso_date, fraction, whole, whole, flags, fraction, whole, whole, repeat(fraction, 4))
    ) AND (f[8] = '' OR try_cast(f[8] AS DATE) IS NOT NULL)
),
train AS (
    SELECT * REPLACE (
        if(isnan(sale_amount), NULL, sale_amount) AS sale_amount,
        if(isnan(discount), NULL, discount) AS discount,
        if(isnan(precpt), NULL, precpt) AS precpt,
        if(isnan(avg_temperature), NULL, avg_temperature) AS avg_temperature,
        if(isnan(avg_humidity), NULL, avg_humidity) AS avg_humidity,
        if(isnan(avg_wind_level), NULL, avg_wind_level) AS avg_wind_level
    )
    FROM daily_train
)
SELECT
    count(*) AS train_rows,
    (SELECT count(*) FROM well_formed) AS eval_rows,
    19 AS n_columns,
    min(dt) AS start_date,
    max(dt) AS end_date,
    (max(dt) - min(dt))::INT AS duration_days,
    count(DISTINCT store_id) AS unique_stores,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT city_id) AS unique_cities,
    count(DISTINCT (store_id, product_id)) FILTER (store_id IS NOT NULL AND product_id IS NOT NULL)
        AS total_store_product_combinations,
    avg(sale_amount) AS mean_sales,
    median(sale_amount) AS median_sales,
    100 * count(*) FILTER (sale_amount = 0) / nullif(count(*), 0) AS zero_sales_percentage,
    max(sale_amount) AS max_sales,
    coalesce(sum(len([slot FOR slot IN hours_stock_status IF slot = 0])), 0)::BIGINT AS stockout_hours,
    100 * count(*) FILTER (list_contains(hours_stock_status, 0)) / nullif(count(*), 0) AS stockout_rate_percent,
    count(DISTINCT store_id) FILTER (list_contains(hours_stock_status, 0)) AS stores_with_stockouts,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (hours_stock_status) FROM train)) AS duplicate_rows
FROM train

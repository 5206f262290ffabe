-- Entity, lag, rolling, calendar, trend and interaction features for every hourly training row.
WITH hours AS (
    SELECT row_number() OVER (ORDER BY dt) AS position, * REPLACE (
        coalesce(hours_stock_status, 0) AS hours_stock_status,
        if(isnan(sale_amount), NULL, sale_amount) AS sale_amount,
        if(isnan(discount), NULL, discount) AS discount,
        if(isnan(precpt), NULL, precpt) AS precpt,
        if(isnan(avg_temperature), NULL, avg_temperature) AS avg_temperature,
        if(isnan(avg_humidity), NULL, avg_humidity) AS avg_humidity,
        if(isnan(avg_wind_level), NULL, avg_wind_level) AS avg_wind_level
    )
    FROM hourly_train
),
cities AS (
    SELECT
        city_id,
        round_even(100 * avg(sale_amount), 0) / 100 AS city_avg_sales,
        round_even(100 * avg(hours_stock_status), 0) / 100 AS city_stock_availability
    FROM hours
    GROUP BY city_id
),
stores AS (
    SELECT
        store_id,
        round_even(100 * avg(sale_amount), 0) / 100 AS store_avg_sales,
        round_even(100 * stddev_samp(sale_amount), 0) / 100 AS store_sales_volatility,
        round_even(100 * max(sale_amount), 0) / 100 AS store_max_sales,
        count(DISTINCT product_id) AS store_product_count
    FROM hours
    GROUP BY store_id
),
products AS (
    SELECT
        product_id,
        round_even(100 * avg(sale_amount), 0) / 100 AS product_avg_sales,
        round_even(100 * stddev_samp(sale_amount), 0) / 100 AS product_sales_volatility,
        count(DISTINCT store_id) AS product_store_count
    FROM hours
    GROUP BY product_id
)
SELECT
    * EXCLUDE (position),
    lag(sale_amount, 1) OVER series AS sale_amount_lag_1,
    lag(sale_amount, 2) OVER series AS sale_amount_lag_2,
    lag(sale_amount, 3) OVER series AS sale_amount_lag_3,
    lag(sale_amount, 7) OVER series AS sale_amount_lag_7,
    lag(sale_amount, 14) OVER series AS sale_amount_lag_14,
    lag(sale_amount, 21) OVER series AS sale_amount_lag_21,
    lag(hours_stock_status, 1) OVER series AS stockout_lag_1,
    lag(hours_stock_status, 2) OVER series AS stockout_lag_2,
    lag(hours_stock_status, 3) OVER series AS stockout_lag_3,
    lag(hours_stock_status, 7) OVER series AS stockout_lag_7,
    avg(sale_amount) OVER last_6 AS sale_amount_rolling_mean_6,
    coalesce(stddev_samp(sale_amount) OVER last_6, 0) AS sale_amount_rolling_std_6,
    max(sale_amount) OVER last_6 AS sale_amount_rolling_max_6,
    median(sale_amount) OVER last_6 AS sale_amount_rolling_median_6,
    avg(sale_amount) OVER last_24 AS sale_amount_rolling_mean_24,
    coalesce(stddev_samp(sale_amount) OVER last_24, 0) AS sale_amount_rolling_std_24,
    max(sale_amount) OVER last_24 AS sale_amount_rolling_max_24,
    median(sale_amount) OVER last_24 AS sale_amount_rolling_median_24,
    avg(sale_amount) OVER last_168 AS sale_amount_rolling_mean_168,
    coalesce(stddev_samp(sale_amount) OVER last_168, 0) AS sale_amount_rolling_std_168,
    max(sale_amount) OVER last_168 AS sale_amount_rolling_max_168,
    median(sale_amount) OVER last_168 AS sale_amount_rolling_median_168,
    hour(dt)::INT AS hour,
    (isodow(dt) - 1)::INT AS day_of_week,
    day(dt)::INT AS day_of_month,
    month(dt)::INT AS month,
    quarter(dt)::INT AS quarter,
    week(dt)::INT AS week_of_year,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    (day_of_week >= 5)::INT AS is_weekend,
    1 - is_weekend AS is_weekday,
    (hour BETWEEN 7 AND 9)::INT AS is_morning_rush,
    (hour BETWEEN 11 AND 14)::INT AS is_lunch_time,
    (hour BETWEEN 17 AND 20)::INT AS is_evening_rush,
    (hour NOT BETWEEN 6 AND 21)::INT AS is_late_night,
    floor(epoch(dt - min(dt) OVER ()) / 86400)::INT AS days_since_start,
    epoch(dt - min(dt) OVER ()) / 3600 AS hours_since_start,
    avg_temperature * hour AS temp_hour_interaction,
    precpt * is_weekend AS rain_weekend_interaction,
    discount * is_weekend AS discount_weekend,
    discount * is_evening_rush AS discount_evening,
    hours_stock_status * hour AS stock_hour_interaction
FROM hours
LEFT JOIN cities USING (city_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN products USING (product_id)
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY position),
    last_6 AS (series ROWS 5 PRECEDING),
    last_24 AS (series ROWS 23 PRECEDING),
    last_168 AS (series ROWS 167 PRECEDING)

-- Calendar cycles and three lags for every hourly training row.
WITH hours AS (
    SELECT * REPLACE (
        if(isnan(sale_amount), NULL, sale_amount) AS sale_amount,
        if(isnan(discount), NULL, discount) AS discount,
        if(isnan(precpt), NULL, precpt) AS precpt,
        if(isnan(avg_temperature), NULL, avg_temperature) AS avg_temperature,
        if(isnan(avg_humidity), NULL, avg_humidity) AS avg_humidity,
        if(isnan(avg_wind_level), NULL, avg_wind_level) AS avg_wind_level
    )
    FROM hourly_train
)
SELECT
    *,
    hour(dt)::INT AS hour,
    (isodow(dt) - 1)::INT AS day_of_week,
    month(dt)::INT AS month,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    lag(sale_amount, 1) OVER series AS sale_amount_lag_1,
    lag(sale_amount, 7) OVER series AS sale_amount_lag_7,
    lag(sale_amount, 168) OVER series AS sale_amount_lag_168
FROM hours
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY dt)

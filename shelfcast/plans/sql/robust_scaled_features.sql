-- Daily values filled with their median and scaled by their interquartile range.
WITH cells AS (
    SELECT * EXCLUDE (raw), if(isinf(raw), sign(raw) * 1e10, if(isnan(raw), NULL, raw)) AS x
    FROM (
        SELECT
            row_number() OVER () AS row_id, store_id, product_id, dt, sale_amount,
            COLUMNS(* EXCLUDE (city_id, store_id, product_id, dt, sale_amount, hours_stock_status))::DOUBLE
        FROM daily_train
    ) UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (COLUMNS(* EXCLUDE (row_id, store_id, product_id, dt, sale_amount)))
    )
),
filled AS (
    SELECT *, coalesce(x, median(x) OVER (PARTITION BY feature)) AS v FROM cells
),
fitted AS (
    SELECT feature, quantile_cont(v, [0.25, 0.5, 0.75]) AS q FROM filled GROUP BY feature
),
scaled AS (
    SELECT *, (v - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]) AS z FROM filled JOIN fitted USING (feature)
)
SELECT
    store_id, product_id, dt, sale_amount,
    max(z) FILTER (feature = 'management_group_id') AS management_group_id_scaled,
    max(z) FILTER (feature = 'first_category_id') AS first_category_id_scaled,
    max(z) FILTER (feature = 'second_category_id') AS second_category_id_scaled,
    max(z) FILTER (feature = 'third_category_id') AS third_category_id_scaled,
    max(z) FILTER (feature = 'hours_sale') AS hours_sale_scaled,
    max(z) FILTER (feature = 'stock_hour6_22_cnt') AS stock_hour6_22_cnt_scaled,
    max(z) FILTER (feature = 'discount') AS discount_scaled,
    max(z) FILTER (feature = 'holiday_flag') AS holiday_flag_scaled,
    max(z) FILTER (feature = 'activity_flag') AS activity_flag_scaled,
    max(z) FILTER (feature = 'precpt') AS precpt_scaled,
    max(z) FILTER (feature = 'avg_temperature') AS avg_temperature_scaled,
    max(z) FILTER (feature = 'avg_humidity') AS avg_humidity_scaled,
    max(z) FILTER (feature = 'avg_wind_level') AS avg_wind_level_scaled
FROM scaled
GROUP BY row_id, store_id, product_id, dt, sale_amount

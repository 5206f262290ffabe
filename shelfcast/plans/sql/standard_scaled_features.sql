-- Evaluation values filled and standardised with the training values' statistics.
WITH cells AS (
    SELECT * EXCLUDE (raw), if(isinf(raw), sign(raw) * 1e10, if(isnan(raw), NULL, raw)) AS x
    FROM (
        SELECT
            row_number() OVER () AS row_id, is_train, store_id, product_id, dt, sale_amount,
            COLUMNS(* EXCLUDE (is_train, city_id, store_id, product_id, dt, sale_amount))::DOUBLE
        FROM (SELECT true AS is_train, * FROM hourly_train UNION ALL SELECT false, * FROM hourly_eval)
    ) UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (COLUMNS(* EXCLUDE (row_id, is_train, store_id, product_id, dt, sale_amount)))
    )
),
filled AS (
    SELECT *, coalesce(x, middle) AS v
    FROM cells JOIN (SELECT feature, median(x) AS middle FROM cells WHERE is_train GROUP BY feature) USING (feature)
),
fitted AS (
    SELECT feature, avg(v) AS center, if(min(v) = max(v), 1, stddev_pop(v)) AS spread
    FROM filled
    WHERE is_train
    GROUP BY feature
),
scaled AS (
    SELECT *, (v - center) / spread AS z FROM filled JOIN fitted USING (feature) WHERE NOT is_train
)
SELECT
    store_id, product_id, dt, sale_amount,
    max(z) FILTER (feature = 'management_group_id') AS management_group_id_scaled,
    max(z) FILTER (feature = 'first_category_id') AS first_category_id_scaled,
    max(z) FILTER (feature = 'second_category_id') AS second_category_id_scaled,
    max(z) FILTER (feature = 'third_category_id') AS third_category_id_scaled,
    max(z) FILTER (feature = 'hours_sale') AS hours_sale_scaled,
    max(z) FILTER (feature = 'stock_hour6_22_cnt') AS stock_hour6_22_cnt_scaled,
    max(z) FILTER (feature = 'hours_stock_status') AS hours_stock_status_scaled,
    max(z) FILTER (feature = 'discount') AS discount_scaled,
    max(z) FILTER (feature = 'holiday_flag') AS holiday_flag_scaled,
    max(z) FILTER (feature = 'activity_flag') AS activity_flag_scaled,
    max(z) FILTER (feature = 'precpt') AS precpt_scaled,
    max(z) FILTER (feature = 'avg_temperature') AS avg_temperature_scaled,
    max(z) FILTER (feature = 'avg_humidity') AS avg_humidity_scaled,
    max(z) FILTER (feature = 'avg_wind_level') AS avg_wind_level_scaled
FROM scaled
GROUP BY row_id, store_id, product_id, dt, sale_amount

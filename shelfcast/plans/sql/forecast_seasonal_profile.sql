-- Each evaluation hour beside its series' training means at that hour of the day and week.
WITH hours AS (
    SELECT store_id, product_id, hour(dt) AS h, isodow(dt) AS d, sale_amount AS y
    FROM hourly_train
    WHERE NOT isnan(sale_amount)
),
daily AS (
    SELECT store_id, product_id, h, avg(y) AS mean FROM hours GROUP BY ALL
),
weekly AS (
    SELECT store_id, product_id, h, d, avg(y) AS mean FROM hours GROUP BY ALL
)
SELECT
    store_id, product_id, dt, sale_amount,
    greatest(daily.mean, 0) AS pred_daily,
    greatest(weekly.mean, 0) AS pred_weekly
FROM (SELECT *, hour(dt) AS h, isodow(dt) AS d FROM hourly_eval)
LEFT JOIN daily USING (store_id, product_id, h)
LEFT JOIN weekly USING (store_id, product_id, h, d)

-- What the stream must arrive at: the naive forecasts from each series' distinct hours.
WITH hours AS (
    SELECT DISTINCT store_id, product_id, dt, sale_amount AS y FROM hourly_train WHERE NOT isnan(sale_amount)
)
SELECT
    store_id, product_id,
    len(ys) AS n_hours,
    last_dt,
    greatest(ys[-1], 0) AS pred_last,
    greatest(list_avg(ys[greatest(len(ys) - 23, 1):]), 0) AS pred_trailing_mean,
    greatest(list_avg(ys), 0) AS pred_mean,
    greatest(ys[-1] + (ys[-1] - ys[1]) / greatest(len(ys) - 1, 1), 0) AS pred_drift
FROM (SELECT store_id, product_id, max(dt) AS last_dt, list(y ORDER BY dt) AS ys FROM hours GROUP BY ALL)

-- The four naive forecasts from each series' whole list of amounts. greatest() turns null into 0.
WITH series AS (
    SELECT store_id, product_id, list(sale_amount ORDER BY dt) AS ys
    FROM hourly_train
    WHERE NOT isnan(sale_amount)
    GROUP BY ALL
)
SELECT
    store_id, product_id, dt, sale_amount,
    greatest(ys[-1], 0) AS pred_last,
    greatest(list_avg(ys[greatest(len(ys) - 23, 1):]), 0) AS pred_trailing_mean,
    greatest(list_avg(ys), 0) AS pred_mean,
    greatest(ys[-1] + (ys[-1] - ys[1]) / greatest(len(ys) - 1, 1), 0) AS pred_drift
FROM hourly_eval LEFT JOIN series USING (store_id, product_id)

-- Backward-looking features over series that run on from training into evaluation.
WITH hours AS (
    SELECT 'train' AS split, store_id, product_id, dt, if(isnan(sale_amount), NULL, sale_amount) AS sale_amount
    FROM hourly_train
    UNION
    SELECT 'eval', store_id, product_id, dt, if(isnan(sale_amount), NULL, sale_amount)
    FROM hourly_eval ANTI JOIN hourly_train USING (store_id, product_id, dt)
)
SELECT
    *,
    epoch(dt - (SELECT min(dt) FROM hourly_train)) / 3600 AS hours_since_start,
    avg(sale_amount) FILTER (split = 'train') OVER (PARTITION BY store_id) AS store_avg_sales,
    avg(sale_amount) FILTER (split = 'train') OVER (PARTITION BY product_id) AS product_avg_sales,
    lag(sale_amount, 1) OVER series AS sale_amount_lag_1,
    lag(sale_amount, 2) OVER series AS sale_amount_lag_2,
    lag(sale_amount, 3) OVER series AS sale_amount_lag_3,
    lag(sale_amount, 7) OVER series AS sale_amount_lag_7,
    lag(sale_amount, 14) OVER series AS sale_amount_lag_14,
    lag(sale_amount, 21) OVER series AS sale_amount_lag_21,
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
    median(sale_amount) OVER last_168 AS sale_amount_rolling_median_168
FROM hours
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY dt),
    last_6 AS (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    last_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    last_168 AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)

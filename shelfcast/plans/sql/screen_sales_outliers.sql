-- Each distinct hour's distance, in deviations, from the mean of its series at that clock hour.
WITH hours AS (
    SELECT
        store_id, product_id, dt, sale_amount, count(*) AS n_copies, if(isfinite(sale_amount), sale_amount, NULL) AS y
    FROM hourly_train
    GROUP BY store_id, product_id, dt, sale_amount
),
scored AS (
    SELECT
        *,
        if(min(y) OVER peers < max(y) OVER peers, (y - avg(y) OVER peers) / stddev_samp(y) OVER peers, NULL) AS z_score
    FROM hours
    WINDOW peers AS (PARTITION BY store_id, product_id, hour(dt))
)
SELECT
    * EXCLUDE (y),
    CASE WHEN y IS NULL THEN 'missing' WHEN abs(z_score) > 3 + 1e-9 THEN 'outlier' ELSE 'kept' END AS verdict
FROM scored

-- All seven metrics of the candidate per store and first-level category.
WITH usable AS (
    SELECT *, y_true AS y, pred_candidate AS p FROM scored_hours WHERE NOT isnan(y_true) AND NOT isnan(pred_candidate)
),
steps AS (
    SELECT abs(sale_amount - lag(sale_amount) OVER series) AS step
    FROM hourly_train
    WHERE NOT isnan(sale_amount)
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY dt)
)
SELECT
    store_id, first_category_id,
    count(*) AS n_observations,
    avg(abs(p - y)) AS mae,
    sqrt(avg((p - y) ^ 2)) AS rmse,
    100 * avg(abs(p - y) / greatest(abs(y), 1e-8)) AS mape,
    100 * avg(abs(p - y) / ((abs(y) + abs(p)) / 2 + 1e-8)) AS smape,
    avg(p - y) AS bias,
    100 * bias / (avg(y) + 1e-8) AS bias_percentage,
    mae / ((SELECT avg(step) FROM steps) + 1e-8) AS mase
FROM usable
WHERE first_category_id IS NOT NULL
GROUP BY store_id, first_category_id

-- All seven metrics for each of the three forecasts.
WITH usable AS (
    SELECT *
    FROM (
        SELECT
            store_id, dt, y_true AS y,
            unnest(['pred_planner', 'pred_legacy', 'pred_candidate']) AS model,
            unnest([pred_planner, pred_legacy, pred_candidate]) AS p
        FROM scored_hours
    )
    WHERE NOT isnan(y) AND NOT isnan(p)
),
steps AS (
    SELECT abs(sale_amount - lag(sale_amount) OVER series) AS step
    FROM hourly_train
    WHERE NOT isnan(sale_amount)
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY dt)
)
SELECT
    model,
    count(y) AS n_observations,
    avg(abs(p - y)) AS mae,
    sqrt(avg((p - y) ^ 2)) AS rmse,
    100 * avg(abs(p - y) / greatest(abs(y), 1e-8)) AS mape,
    100 * avg(abs(p - y) / ((abs(y) + abs(p)) / 2 + 1e-8)) AS smape,
    avg(p - y) AS bias,
    100 * bias / (avg(y) + 1e-8) AS bias_percentage,
    mae / ((SELECT avg(step) FROM steps) + 1e-8) AS mase
FROM (SELECT unnest(['pred_planner', 'pred_legacy', 'pred_candidate']) AS model) LEFT JOIN usable USING (model)
GROUP BY model

-- The candidate's metrics with and without known stock.
WITH usable AS (
    SELECT *, y_true AS y, pred_candidate AS p FROM scored_hours WHERE NOT isnan(y_true) AND NOT isnan(pred_candidate)
)
SELECT
    if(hours_stock_status > 0, 'in_stock', 'stockout') AS stock_status,
    count(*) AS n_observations,
    avg(abs(p - y)) AS mae,
    sqrt(avg((p - y) ^ 2)) AS rmse,
    100 * avg(abs(p - y) / greatest(abs(y), 1e-8)) AS mape,
    100 * avg(abs(p - y) / ((abs(y) + abs(p)) / 2 + 1e-8)) AS smape,
    avg(p - y) AS bias,
    100 * bias / (avg(y) + 1e-8) AS bias_percentage
FROM usable
GROUP BY stock_status

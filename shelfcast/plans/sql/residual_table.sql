-- The candidate's errors in every scored hour.
WITH hours AS (
    SELECT
        store_id, product_id, dt,
        if(isnan(y_true), NULL, y_true) AS y_true,
        if(isnan(pred_candidate), NULL, pred_candidate) AS y_pred
    FROM scored_hours
)
SELECT
    *,
    y_pred - y_true AS residual,
    abs(residual) AS abs_error,
    100 * abs_error / greatest(abs(y_true), 1e-8) AS pct_error,
    if(y_true >= (SELECT median(y_true) FROM hours), 'high', 'low') AS volume_category
FROM hours

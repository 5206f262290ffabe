-- The five baselines refitted from scratch at each of five cutoffs.
WITH hours AS (
    SELECT DISTINCT store_id, product_id, dt, sale_amount AS y FROM hourly_train WHERE NOT isnan(sale_amount)
),
cases AS (
    SELECT
        *,
        hour(dt) AS h,
        (SELECT max(dt) FROM hourly_train) - to_hours(24 * (6 + fold)) AS cutoff,
        dt <= (SELECT max(dt) FROM hourly_train) - to_hours(24 * (6 + fold)) AS is_history
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM hours)
),
series AS (
    SELECT fold, store_id, product_id, list(y ORDER BY dt) AS ys FROM cases WHERE is_history GROUP BY ALL
),
profiles AS (
    SELECT fold, store_id, product_id, h, avg(y) AS at_hour FROM cases WHERE is_history GROUP BY ALL
),
predicted AS (
    SELECT
        cases.*,
        unnest(['last', 'trailing_mean', 'mean', 'drift', 'hour_profile']) AS model,
        greatest(unnest([
            ys[-1],
            list_avg(ys[greatest(len(ys) - 23, 1):]),
            list_avg(ys),
            ys[-1] + (ys[-1] - ys[1]) / greatest(len(ys) - 1, 1),
            at_hour
        ]), 0) - y AS e
    FROM cases
    LEFT JOIN series USING (fold, store_id, product_id)
    LEFT JOIN profiles USING (fold, store_id, product_id, h)
    WHERE NOT is_history
)
SELECT
    fold, cutoff, model, horizon,
    count(*) AS n_observations, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias
FROM (SELECT *, unnest([1, 6, 24, 168]) AS horizon FROM predicted)
WHERE dt <= cutoff + to_hours(horizon)
GROUP BY ALL

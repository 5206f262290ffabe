-- Each series' baselines scored in a validation stage and a final stage; the first picks the model.
WITH train AS (
    SELECT DISTINCT store_id, product_id, dt, sale_amount AS y FROM hourly_train WHERE NOT isnan(sale_amount)
),
evaluation AS (
    SELECT DISTINCT store_id, product_id, dt, sale_amount AS y FROM hourly_eval WHERE NOT isnan(sale_amount)
),
cases AS (
    SELECT *, hour(dt) AS h
    FROM (
        SELECT *, 'validation' AS stage, dt <= (SELECT max(dt) FROM hourly_train) - to_hours(168) AS is_history
        FROM train
        UNION ALL SELECT *, 'final', true FROM train
        UNION ALL SELECT *, 'final', false FROM evaluation
    )
),
series AS (
    SELECT stage, store_id, product_id, list(y ORDER BY dt) AS ys FROM cases WHERE is_history GROUP BY ALL
),
profiles AS (
    SELECT stage, store_id, product_id, h, avg(y) AS at_hour FROM cases WHERE is_history GROUP BY ALL
),
predicted AS (
    SELECT
        cases.*,
        ys IS NOT NULL AS has_history,
        unnest(['last', 'trailing_mean', 'mean', 'drift', 'hour_profile']) AS model,
        greatest(unnest([
            ys[-1],
            list_avg(ys[greatest(len(ys) - 23, 1):]),
            list_avg(ys),
            ys[-1] + (ys[-1] - ys[1]) / greatest(len(ys) - 1, 1),
            at_hour
        ]), 0) - y AS e
    FROM cases
    LEFT JOIN series USING (stage, store_id, product_id)
    LEFT JOIN profiles USING (stage, store_id, product_id, h)
    WHERE NOT is_history
),
scores AS (
    SELECT stage, store_id, product_id, model, count(*) AS n, avg(abs(e)) AS mae
    FROM predicted
    WHERE has_history
    GROUP BY ALL
),
near_best AS (
    FROM scores WHERE stage = 'validation' QUALIFY mae <= min(mae) OVER (PARTITION BY store_id, product_id) + 1e-9
),
chosen AS (
    SELECT DISTINCT ON (store_id, product_id) *
    FROM near_best
    ORDER BY list_position(['last', 'trailing_mean', 'mean', 'drift', 'hour_profile'], model)
)
SELECT
    store_id, product_id,
    model AS best_model,
    chosen.mae AS validation_mae,
    coalesce(final.n, 0) AS eval_rows,
    final.mae AS eval_mae
FROM chosen LEFT JOIN (FROM scores WHERE stage = 'final') AS final USING (store_id, product_id, model)

-- Each forecast's error over that of repeating the amount 1, 24 or 168 rows earlier.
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
history AS (
    SELECT store_id, product_id, dt, sale_amount AS y FROM hourly_train WHERE NOT isnan(sale_amount)
),
gaps AS (
    SELECT seasonal_period, abs(y - lag(y, seasonal_period) OVER series) AS gap
    FROM (SELECT *, unnest([1, 24, 168]) AS seasonal_period FROM history)
    WINDOW series AS (PARTITION BY seasonal_period, store_id, product_id ORDER BY dt)
),
errors AS (
    SELECT model, avg(abs(p - y)) AS mae, avg(abs(y - (SELECT avg(y) FROM history))) AS against_mean
    FROM (SELECT unnest(['pred_planner', 'pred_legacy', 'pred_candidate']) AS model) LEFT JOIN usable USING (model)
    GROUP BY model
)
SELECT
    model, seasonal_period, mae,
    coalesce(mean_gap, against_mean) AS naive_error,
    mae / (naive_error + 1e-8) AS mase
FROM (SELECT *, unnest([1, 24, 168]) AS seasonal_period FROM errors)
LEFT JOIN (SELECT seasonal_period, avg(gap) AS mean_gap FROM gaps GROUP BY ALL) USING (seasonal_period)

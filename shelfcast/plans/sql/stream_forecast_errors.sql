-- What the stream must arrive at: every usable forecast counted in its four windows.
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
)
SELECT
    store_id, model,
    time_bucket(INTERVAL 6 HOUR, dt) - to_hours(back) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS n_observations,
    avg(abs(p - y)) AS mae,
    sqrt(avg((p - y) ^ 2)) AS rmse,
    avg(p - y) AS bias
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM usable)
GROUP BY store_id, model, window_start

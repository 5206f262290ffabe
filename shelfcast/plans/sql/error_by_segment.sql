-- The candidate's error and bias in each of six segments, empty ones included.
WITH usable AS (
    SELECT *, y_true AS y, pred_candidate AS p FROM scored_hours WHERE NOT isnan(y_true) AND NOT isnan(pred_candidate)
),
placed AS (
    SELECT p - y AS e, unnest([
        if(y >= (SELECT median(y) FROM usable), 'high', 'low'),
        if(hour_of_day IN (7, 8, 9, 17, 18, 19, 20), 'peak', 'offpeak'),
        if(hours_stock_status = 0, 'stockout', 'in-stock')
    ]) AS segment
    FROM usable
)
SELECT dimension, segment, count(e) AS n_observations, avg(abs(e)) AS mae, avg(e) AS bias
FROM (
    VALUES ('volume', 'high'), ('volume', 'low'), ('hour', 'peak'), ('hour', 'offpeak'),
        ('stock', 'stockout'), ('stock', 'in-stock')
) AS segments (dimension, segment)
LEFT JOIN placed USING (segment)
GROUP BY ALL

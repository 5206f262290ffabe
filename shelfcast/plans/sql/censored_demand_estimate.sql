-- Each series' shortfall in out hours against its own in-stock means.
WITH expectations AS (
    SELECT *, coalesce(
        avg(sale_amount) FILTER (hours_stock_status = 1) OVER (PARTITION BY store_id, product_id, hour(dt)),
        avg(sale_amount) FILTER (hours_stock_status = 1) OVER (PARTITION BY store_id, product_id)
    ) AS expected
    FROM (SELECT DISTINCT * FROM hourly_train WHERE NOT isnan(sale_amount))
)
SELECT
    store_id, product_id,
    count(*) FILTER (hours_stock_status = 0) AS stockout_hours,
    sum(sale_amount) AS observed_sales,
    sum(if(hours_stock_status = 0, greatest(expected - sale_amount, 0), 0)) AS lost_sales,
    observed_sales + lost_sales AS estimated_demand
FROM expectations
GROUP BY store_id, product_id
HAVING bool_or(hours_stock_status = 1)

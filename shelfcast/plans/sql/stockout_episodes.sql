-- Runs of out hours in which each row comes exactly an hour after the series' row before it.
WITH hours AS (
    SELECT DISTINCT store_id, product_id, dt, hours_stock_status AS status, discount, sale_amount FROM hourly_train
),
marked AS (
    SELECT *, coalesce(lag(status) OVER series = 0 AND lag(dt) OVER series + INTERVAL 1 HOUR = dt, false) AS goes_on
    FROM hours
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY dt)
),
numbered AS (
    SELECT *, count_if(NOT goes_on) OVER (PARTITION BY store_id, product_id ORDER BY dt) AS episode
    FROM marked
    WHERE status = 0
),
episodes AS (
    SELECT
        store_id,
        product_id,
        min(dt) AS start_dt,
        max(dt) + INTERVAL 1 HOUR AS end_dt,
        count(*) AS stockout_hours,
        count(*) FILTER (discount > 0 AND NOT isnan(discount)) AS promo_hours,
        coalesce(sum(sale_amount) FILTER (NOT isnan(sale_amount)), 0) AS sales_during_stockout
    FROM numbered
    GROUP BY store_id, product_id, episode
)
SELECT episodes.*, coalesce(hours.status = 1, false)::INTEGER AS restocked
FROM episodes
LEFT JOIN hours ON (hours.store_id, hours.product_id, hours.dt) = (episodes.store_id, episodes.product_id, end_dt)

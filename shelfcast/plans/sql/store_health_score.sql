-- Each dashboard row's rank by sales, and the score made from it.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
)
SELECT
    store_id, city_id, management_group_id,
    rank() OVER (ORDER BY sum(y) DESC NULLS FIRST) AS sales_rank,
    count(*) FILTER (token = '0') / count(*) AS stockout_rate,
    stddev_samp(y) AS sales_volatility,
    0.5 / sales_rank + 0.3 * (1 - stockout_rate) + 0.2 / (1 + sales_volatility) AS store_health_score
FROM slots
GROUP BY store_id, city_id, management_group_id

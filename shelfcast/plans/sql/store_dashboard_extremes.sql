-- The first five dashboard rows by sales and by stockout rate.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
),
dashboard AS (
    SELECT
        city_id, store_id, management_group_id,
        count(DISTINCT dt) AS active_days,
        count(*) AS total_store_hours,
        sum(y) AS total_sales,
        avg(y) AS avg_sales_per_hour,
        count(*) FILTER (y > 0) / count(*) AS sales_activity_rate,
        count(*) FILTER (token = '0') AS stockout_hours,
        count(*) FILTER (token = '0') / count(*) AS stockout_rate,
        sum(if(token = '0', y, 0)) AS sales_during_stockout,
        count(*) FILTER (y > 0) AS hours_with_sales,
        avg(y) FILTER (discount > 0) AS avg_sales_with_discount,
        avg(y) FILTER (discount = 0) AS avg_sales_without_discount,
        stddev_samp(y) AS sales_volatility
    FROM slots
    GROUP BY ALL
)
SELECT
    ranking,
    row_number() OVER (
        PARTITION BY ranking
        ORDER BY if(ranking = 'top_sales', total_sales, stockout_rate) DESC NULLS FIRST,
            city_id NULLS LAST, store_id NULLS LAST, management_group_id NULLS LAST
    )::INT AS place,
    * EXCLUDE (ranking)
FROM (SELECT *, unnest(['top_sales', 'worst_stockout']) AS ranking FROM dashboard)
QUALIFY place <= 5

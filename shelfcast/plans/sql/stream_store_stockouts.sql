-- What the stream must arrive at: each store's daily share of out slots.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
)
SELECT
    store_id, dt,
    count(*) AS total_hours,
    count(*) FILTER (token = '0') AS stockout_hours,
    stockout_hours / total_hours AS stockout_rate,
    (stockout_rate > 0.2)::INT AS at_risk
FROM slots
GROUP BY store_id, dt

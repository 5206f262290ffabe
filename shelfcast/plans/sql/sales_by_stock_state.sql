-- Out slots beside all other slots.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
)
SELECT
    if(token = '0', 'Stockout', 'In Stock') AS stock_status,
    count(*) AS total_hours,
    100 * count(*) / sum(count(*)) OVER () AS hour_percentage,
    avg(y) AS avg_sales
FROM slots
GROUP BY stock_status

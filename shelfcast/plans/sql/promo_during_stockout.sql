-- Out slots with and without a discount.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
)
SELECT
    if(discount > 0, 'Promotion', 'No Promotion') AS promo_status,
    count(*) AS stockout_hours,
    avg(y) AS avg_sales_during_stockout,
    sum(y) AS total_sales_during_stockout
FROM slots
WHERE token = '0'
GROUP BY ALL

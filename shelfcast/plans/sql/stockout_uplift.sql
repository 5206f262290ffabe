-- Each store's sales with its out slots valued at its mean in slot.
WITH slots AS (
    SELECT *, sale_amount AS y, unnest(regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+')) AS token
    FROM raw_sales_data
),
valued AS (
    SELECT store_id, y, token, avg(y) FILTER (token = '1') OVER (PARTITION BY store_id) AS usual
    FROM slots
    WHERE store_id IS NOT NULL
)
SELECT
    store_id,
    sum(y) AS actual_sales,
    sum(if(token = '0', usual, y)) AS potential_sales,
    sum(if(token = '0', usual - y, 0)) AS potential_uplift
FROM valued
GROUP BY store_id
HAVING bool_or(token = '1')

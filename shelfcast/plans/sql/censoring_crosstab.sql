-- The share of zero amounts per known stock status and over all of them.
SELECT
    coalesce(hours_stock_status::VARCHAR, 'All') AS stock_status,
    count(*) AS n_rows,
    count(*) FILTER (sale_amount = 0) / count(*) AS zero_share,
    1 - zero_share AS non_zero_share
FROM hourly_train
WHERE hours_stock_status IS NOT NULL
GROUP BY ROLLUP (hours_stock_status)
HAVING n_rows > 0

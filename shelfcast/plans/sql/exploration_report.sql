-- Every hourly row counted once in each of five sections.
WITH hours AS (
    SELECT *, if(isnan(sale_amount), NULL, sale_amount) AS y FROM hourly_train
),
bucketed AS (
    SELECT
        y,
        hours_stock_status,
        unnest(['hour', 'weekday', 'date', 'stock_status', 'all']) AS section,
        unnest([hour(dt)::VARCHAR, strftime(dt, '%a'), dt::DATE::VARCHAR, hours_stock_status::VARCHAR, 'all']) AS bucket
    FROM hours
)
SELECT
    section,
    bucket,
    count(*) AS n_rows,
    count(y) AS n_amounts,
    coalesce(sum(y), 0) AS total_sales,
    avg(y) AS mean_sales,
    stddev_samp(y) AS std_sales,
    count(*) FILTER (hours_stock_status = 0) / count(*) AS stockout_rate
FROM bucketed
WHERE bucket IS NOT NULL
GROUP BY ALL

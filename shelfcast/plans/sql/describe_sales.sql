-- Descriptive statistics of the hourly amounts.
WITH hours AS (
    SELECT *, if(isnan(sale_amount), NULL, sale_amount) AS y FROM hourly_train
)
SELECT
    count(y) AS n_amounts,
    avg(y) AS mean_sales,
    stddev_samp(y) AS std_sales,
    min(y) AS min_sales,
    quantile_cont(y, 0.25) AS q25,
    quantile_cont(y, 0.5) AS median_sales,
    quantile_cont(y, 0.75) AS q75,
    max(y) AS max_sales,
    CASE WHEN count(y) >= 3 THEN if(min(y) = max(y), 0, skewness(y)) END AS skew,
    count(*) FILTER (y = 0) AS zero_rows,
    count(*) FILTER (y > 0) AS positive_rows,
    zero_rows / nullif(count(*), 0) AS zero_share
FROM hours

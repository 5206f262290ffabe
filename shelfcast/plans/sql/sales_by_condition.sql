-- Every posting counted once under each of three factors.
WITH labelled AS (
    SELECT
        sale_amount,
        unnest(['weather', 'price', 'activity']) AS factor,
        unnest([
            if(precpt > 0, 'Rainy', 'Clear'), if(discount > 0, 'Discounted', 'Regular Price'), activity_flag::VARCHAR
        ]) AS label
    FROM raw_sales_data
)
SELECT factor, label, count(*) AS total_hours, avg(sale_amount) AS avg_sales, sum(sale_amount) AS total_sales
FROM labelled
GROUP BY ALL

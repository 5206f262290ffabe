-- Postings rolled up the product hierarchy.
WITH vectors AS (
    SELECT *, regexp_extract_all(trim(hours_stock_status, '[] '), '[^ ]+') AS tokens
    FROM raw_sales_data
),
counted AS (
    SELECT *, len(tokens) AS n_slots, len([token FOR token IN tokens IF token = '0']) AS n_out
    FROM vectors
)
SELECT
    (4 - bit_count(grouping(management_group_id, first_category_id, second_category_id, third_category_id)))::INT
        AS depth,
    management_group_id, first_category_id, second_category_id, third_category_id,
    count(*) AS n_rows,
    coalesce(sum(sale_amount), 0) AS total_sales,
    coalesce(sum(n_slots), 0)::BIGINT AS total_hours,
    coalesce(sum(n_out), 0)::BIGINT AS stockout_hours,
    stockout_hours / nullif(total_hours, 0) AS stockout_rate,
    coalesce(sum(sale_amount * n_out / nullif(n_slots, 0)), 0) AS sales_during_stockout
FROM counted
GROUP BY ROLLUP (management_group_id, first_category_id, second_category_id, third_category_id)

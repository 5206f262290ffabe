-- A row for each element of each daily stock vector.
SELECT
    store_id, product_id, dt,
    (generate_subscripts(hours_stock_status, 1) - 1)::INT AS hour_of_day,
    unnest(hours_stock_status) AS hour_flag,
    sale_amount
FROM daily_train

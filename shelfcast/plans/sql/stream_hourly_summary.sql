-- What the stream must arrive at: all postings summed per product, store and hour.
SELECT
    dt,
    hours_sale AS hour_of_day,
    dayofweek(dt)::INT AS day_of_week,
    month(dt)::INT AS month,
    (isodow(dt) >= 6 IS TRUE)::INT AS is_weekend,
    ((hours_sale BETWEEN 18 AND 23) IS TRUE)::INT AS is_evening,
    city_id, store_id, management_group_id, first_category_id, second_category_id, third_category_id, product_id,
    sum(sale_amount) AS hourly_sales,
    count(*) AS transaction_count,
    max(stock_hour6_22_cnt) AS stock_hours_available,
    (max(stock_hour6_22_cnt) = 0 IS TRUE)::INT AS stockout_flag,
    max(discount) AS discount_rate,
    max(holiday_flag) AS holiday_flag,
    (bool_or(precpt > 0) IS TRUE)::INT AS is_rainy,
    (sum(sale_amount) > 0 IS TRUE)::INT AS has_sales,
    has_sales * stockout_flag AS high_sales_stockout_risk
FROM raw_sales_data
GROUP BY dt, hours_sale, city_id, store_id, product_id,
    management_group_id, first_category_id, second_category_id, third_category_id

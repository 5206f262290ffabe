-- Each city's sales in weekend product hours in which any posting was discounted.
WITH promoted_hours AS (
    SELECT city_id, sum(sale_amount) AS sold
    FROM raw_sales_data
    WHERE isodow(dt) >= 6
    GROUP BY dt, hours_sale, city_id, store_id, product_id,
        management_group_id, first_category_id, second_category_id, third_category_id
    HAVING bool_or(discount > 0)
)
SELECT city_id, sum(sold) AS weekend_promo_sales
FROM promoted_hours
GROUP BY city_id

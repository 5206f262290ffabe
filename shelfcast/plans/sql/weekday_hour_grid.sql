-- Mean amount with a row per weekday, Monday 0, and a column per clock hour.
WITH hours AS (
    SELECT dt, hour(dt) AS h, if(isnan(sale_amount), NULL, sale_amount) AS y FROM hourly_train
)
SELECT
    (isodow(dt) - 1)::INT AS day_of_week,
    avg(y) FILTER (h = 0) AS hour_0, avg(y) FILTER (h = 1) AS hour_1, avg(y) FILTER (h = 2) AS hour_2,
    avg(y) FILTER (h = 3) AS hour_3, avg(y) FILTER (h = 4) AS hour_4, avg(y) FILTER (h = 5) AS hour_5,
    avg(y) FILTER (h = 6) AS hour_6, avg(y) FILTER (h = 7) AS hour_7, avg(y) FILTER (h = 8) AS hour_8,
    avg(y) FILTER (h = 9) AS hour_9, avg(y) FILTER (h = 10) AS hour_10, avg(y) FILTER (h = 11) AS hour_11,
    avg(y) FILTER (h = 12) AS hour_12, avg(y) FILTER (h = 13) AS hour_13, avg(y) FILTER (h = 14) AS hour_14,
    avg(y) FILTER (h = 15) AS hour_15, avg(y) FILTER (h = 16) AS hour_16, avg(y) FILTER (h = 17) AS hour_17,
    avg(y) FILTER (h = 18) AS hour_18, avg(y) FILTER (h = 19) AS hour_19, avg(y) FILTER (h = 20) AS hour_20,
    avg(y) FILTER (h = 21) AS hour_21, avg(y) FILTER (h = 22) AS hour_22, avg(y) FILTER (h = 23) AS hour_23
FROM hours
GROUP BY ALL

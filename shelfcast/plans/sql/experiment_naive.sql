-- The trailing mean of each daily series, scored on both splits.
WITH well_formed AS (
    SELECT f
    FROM (
        SELECT
            [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line_text, ',')] AS f,
            '([+-]?\d+)?,' AS whole,
            '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?,' AS fraction,
            '(\d{4}-\d\d-\d\d)?,' AS iso_date,
            '(\[ *([+-]?\d+( +[+-]?\d+)*)? *\])?,' AS flags
        FROM daily_eval_lines
        WHERE line_no > 1
    )
    WHERE regexp_full_match(
        array_to_string(f, ',') || ',',
        concat(repeat(whole, 7), iso_date, fraction, whole, whole, flags, fraction, whole, whole, repeat(fraction, 4))
    ) AND (f[8] = '' OR try_cast(f[8] AS DATE) IS NOT NULL)
),
evaluation AS (
    SELECT
        try_cast(f[2] AS BIGINT) AS store_id,
        try_cast(f[7] AS BIGINT) AS product_id,
        try_cast(f[8] AS DATE) AS dt,
        try_cast(f[9] AS DOUBLE) AS sale_amount
    FROM well_formed
),
complete AS (
    SELECT *
    FROM (
        SELECT 'train' AS split, store_id, product_id, dt, sale_amount FROM daily_train
        UNION ALL SELECT 'eval', * FROM evaluation
    )
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(sale_amount)
),
steps AS (
    SELECT abs(sale_amount - lag(sale_amount) OVER series) AS step
    FROM complete
    WHERE split = 'train'
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY dt, sale_amount)
),
series AS (
    SELECT store_id, product_id, list_avg(list(sale_amount ORDER BY dt DESC, sale_amount DESC)[:24]) AS recent
    FROM complete
    WHERE split = 'train'
    GROUP BY ALL
),
scored AS (
    SELECT split, sale_amount AS y, greatest(recent, 0) AS p
    FROM complete LEFT JOIN series USING (store_id, product_id)
)
SELECT
    split,
    count(y) AS n_rows,
    avg(abs(p - y)) AS mae,
    sqrt(avg((p - y) ^ 2)) AS rmse,
    100 * avg(abs(p - y) / greatest(abs(y), 1e-8)) AS mape,
    100 * avg(abs(p - y) / ((abs(y) + abs(p)) / 2 + 1e-8)) AS smape,
    avg(p - y) AS bias,
    100 * bias / (avg(y) + 1e-8) AS bias_percentage,
    if(split = 'eval', mae / ((SELECT avg(step) FROM steps) + 1e-8), NULL) AS mase
FROM (VALUES ('train'), ('eval')) AS splits (split) LEFT JOIN scored USING (split)
GROUP BY split

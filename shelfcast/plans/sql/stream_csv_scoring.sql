-- What the stream must arrive at: every well-formed line beside its series' training mean.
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
series AS (
    SELECT store_id, product_id, avg(sale_amount) AS mean FROM daily_train WHERE NOT isnan(sale_amount) GROUP BY ALL
)
SELECT evaluation.*, greatest(mean, 0) AS prediction
FROM evaluation LEFT JOIN series USING (store_id, product_id)

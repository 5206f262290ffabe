-- The training rows, followed by the well-formed evaluation lines as typed rows.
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
)
SELECT 'train' AS split, * REPLACE (
    dt::TIMESTAMP AS dt,
    if(isnan(sale_amount), NULL, sale_amount) AS sale_amount,
    if(isnan(discount), NULL, discount) AS discount,
    if(isnan(precpt), NULL, precpt) AS precpt,
    if(isnan(avg_temperature), NULL, avg_temperature) AS avg_temperature,
    if(isnan(avg_humidity), NULL, avg_humidity) AS avg_humidity,
    if(isnan(avg_wind_level), NULL, avg_wind_level) AS avg_wind_level
)
FROM daily_train
UNION ALL
SELECT
    'eval',
    try_cast(f[1] AS BIGINT), try_cast(f[2] AS BIGINT), try_cast(f[3] AS BIGINT), try_cast(f[4] AS BIGINT),
    try_cast(f[5] AS BIGINT), try_cast(f[6] AS BIGINT), try_cast(f[7] AS BIGINT), try_cast(f[8] AS TIMESTAMP),
    try_cast(f[9] AS DOUBLE), try_cast(f[10] AS INT), try_cast(f[11] AS INT),
    regexp_extract_all(nullif(f[12], ''), '-?\d+')::INT[],
    try_cast(f[13] AS DOUBLE), try_cast(f[14] AS INT), try_cast(f[15] AS INT), try_cast(f[16] AS DOUBLE),
    try_cast(f[17] AS DOUBLE), try_cast(f[18] AS DOUBLE), try_cast(f[19] AS DOUBLE)
FROM well_formed

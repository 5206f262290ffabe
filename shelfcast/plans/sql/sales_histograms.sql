-- Fifty equal bins of the amounts, and of the logarithms of the positive ones.
WITH points AS (
    SELECT 'plain' AS histogram, sale_amount AS v FROM hourly_train WHERE isfinite(sale_amount)
    UNION ALL
    SELECT 'log', ln(1 + sale_amount) FROM hourly_train WHERE isfinite(sale_amount) AND sale_amount > 0
),
ranges AS (
    SELECT histogram, min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM points
    GROUP BY histogram
),
counts AS (
    SELECT histogram, least(1 + floor(50 * (v - low) / (high - low)), 50)::INT AS bin, count(*) AS n
    FROM points JOIN ranges USING (histogram)
    GROUP BY ALL
)
SELECT
    histogram,
    bin,
    low + (bin - 1) * (high - low) / 50 AS bin_start,
    low + bin * (high - low) / 50 AS bin_end,
    coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM ranges) LEFT JOIN counts USING (histogram, bin)

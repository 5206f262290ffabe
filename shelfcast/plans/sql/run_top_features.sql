-- The first ten usable importances of each run.
WITH entries AS (
    SELECT run_name, unnest(feature_importance, recursive := true), generate_subscripts(feature_importance, 1) AS listed
    FROM run_records
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY importance DESC, listed)::INT AS place
    FROM entries
    WHERE NOT isnan(importance)
)
SELECT
    run_name, place, feature, importance,
    sum(importance) FILTER (place <= 5) OVER run / nullif(sum(importance) OVER run, 0) AS top_5_share,
    sum(importance) FILTER (place <= 10) OVER run / nullif(sum(importance) OVER run, 0) AS top_10_share
FROM placed
WINDOW run AS (PARTITION BY run_name)
QUALIFY place <= 10

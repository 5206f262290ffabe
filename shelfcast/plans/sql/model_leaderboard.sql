-- Runs ranked by evaluation MAE. NaN is found by its text, because DuckDB can optimise isnan() away when the
-- Parquet statistics of a struct field leave NaN out.
WITH scores AS (
    SELECT
        run_name,
        model_name AS model,
        if(eval_metrics.mae::VARCHAR LIKE '%nan', NULL, eval_metrics.mae) AS mae,
        if(eval_metrics.rmse::VARCHAR LIKE '%nan', NULL, eval_metrics.rmse) AS rmse,
        if(eval_metrics.mape::VARCHAR LIKE '%nan', NULL, eval_metrics.mape) AS mape,
        if(eval_metrics.smape::VARCHAR LIKE '%nan', NULL, eval_metrics.smape) AS smape,
        if(eval_metrics.bias::VARCHAR LIKE '%nan', NULL, eval_metrics.bias) AS bias,
        if(eval_metrics.bias_percentage::VARCHAR LIKE '%nan', NULL, eval_metrics.bias_percentage) AS bias_percentage,
        if(eval_metrics.mase::VARCHAR LIKE '%nan', NULL, eval_metrics.mase) AS mase
    FROM run_records
)
SELECT rank() OVER (ORDER BY mae NULLS LAST) AS mae_rank, *
FROM scores

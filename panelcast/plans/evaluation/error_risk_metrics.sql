-- Bias, tail risk, drawdown and normal band of the errors of every model.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), totals AS (
    SELECT *, quantile_cont(e, 0.05) OVER whole AS tail, stddev_pop(e) OVER whole AS deviation,
        sum(e) OVER (whole ORDER BY ts) AS total
    FROM scored
    WINDOW whole AS (PARTITION BY series_id, model)
), drawdowns AS (
    SELECT *, total - max(total) OVER (PARTITION BY series_id, model ORDER BY ts) AS drawdown FROM totals
)
SELECT series_id, model, avg(e) AS mean_error, max(deviation) AS error_std, max(tail) AS var_95,
    avg(e) FILTER (e <= tail + 1e-9) AS expected_shortfall_95, min(drawdown) AS max_drawdown,
    1 / (error_std ** 2 + 1e-8) AS error_stability, 1.959964 * error_std AS ci_width,
    100 * avg((abs(e) <= 1.959964 * deviation)::INTEGER) AS coverage
FROM drawdowns
GROUP BY series_id, model

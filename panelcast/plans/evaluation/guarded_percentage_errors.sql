-- Percentage errors whose divisors are kept away from 0.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), spread AS (
    SELECT *, stddev_pop(y) OVER (PARTITION BY series_id, model) AS deviation FROM scored
)
SELECT series_id, model,
    100 * avg(abs(e / nullif(y + 1e-8, 0))) AS eps_mape,
    least(100 * avg(abs(e) / greatest(abs(y), 1e-8, 0.01 * deviation)), 1000) AS safe_mape,
    least(100 * avg(2 * abs(e) / greatest(abs(y) + abs(p), 1e-8)), 200) AS safe_smape
FROM spread
GROUP BY series_id, model

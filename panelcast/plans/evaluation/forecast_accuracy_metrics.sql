-- Standard, scaled and skill errors of every model.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), moves AS (
    SELECT *, y - lag(y) OVER run AS change, y - lag(y, 24) OVER run AS daily_change
    FROM scored
    WINDOW run AS (PARTITION BY series_id, model ORDER BY ts)
)
SELECT series_id, model, count(*) AS n_rows, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
    100 * coalesce(avg(abs(e / nullif(y, 0))), avg(2 * abs(e) / nullif(abs(y) + abs(p), 0))) AS mape,
    100 * avg(2 * abs(e) / nullif(abs(y) + abs(p), 0)) AS smape,
    CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN if(bool_and(e = 0), 1, 0)
        ELSE 1 - avg(e * e) / var_pop(y) END AS r2,
    mae / nullif(avg(abs(change)), 0) AS mase,
    rmse / nullif(sqrt(avg(change * change)), 0) AS theil_u,
    coalesce(1 - mae / nullif(avg(abs(daily_change)), 0), 0) AS skill_score
FROM moves
GROUP BY series_id, model

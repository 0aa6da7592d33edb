-- Every model's place within its series by each of eight metrics.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), moves AS (
    SELECT *, y - lag(y) OVER run AS change, y - lag(y, 24) OVER run AS daily_change,
        sign(y - lag(y) OVER run) * sign(p - lag(p) OVER run) = 1 AS is_hit
    FROM scored
    WINDOW run AS (PARTITION BY series_id, model ORDER BY ts)
), metrics AS (
    SELECT series_id, model, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, 100 * avg(abs(e / nullif(y, 0))) AS mape,
        coalesce(100 * avg(is_hit::INTEGER), 0) AS directional_accuracy,
        CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN if(bool_and(e = 0), 1, 0)
            ELSE 1 - avg(e * e) / var_pop(y) END AS r2,
        mae / nullif(avg(abs(change)), 0) AS mase,
        rmse / nullif(sqrt(avg(change * change)), 0) AS theil_u,
        coalesce(1 - mae / nullif(avg(abs(daily_change)), 0), 0) AS skill_score
    FROM moves
    GROUP BY series_id, model
)
SELECT series_id, model, metric, value,
    row_number() OVER (
        PARTITION BY series_id, metric
        ORDER BY if(metric IN ('directional_accuracy', 'r2', 'skill_score'), -1, 1) * round(value, 6), model
    )::INTEGER AS place
FROM metrics UNPIVOT (value FOR metric IN (rmse, mae, mape, directional_accuracy, r2, mase, theil_u, skill_score))

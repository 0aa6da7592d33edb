-- Five metrics of every model, its ranks within its series, and the winner.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), moves AS (
    SELECT *, sign(y - lag(y) OVER run) * sign(p - lag(p) OVER run) = 1 AS is_hit
    FROM scored
    WINDOW run AS (PARTITION BY series_id, model ORDER BY ts)
), metrics AS (
    SELECT series_id, model, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, 100 * avg(abs(e / nullif(y, 0))) AS mape,
        coalesce(100 * avg(is_hit::INTEGER), 0) AS directional_accuracy,
        CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN if(bool_and(e = 0), 1, 0)
            ELSE 1 - avg(e * e) / var_pop(y) END AS r2
    FROM moves
    GROUP BY series_id, model
), places AS (
    SELECT series_id, model, metric, if(metric IN ('directional_accuracy', 'r2'), -1, 1) * round(value, 6) AS badness,
        row_number() OVER (PARTITION BY series_id, metric ORDER BY badness, model) AS place
    FROM metrics UNPIVOT (value FOR metric IN (rmse, mae, mape, directional_accuracy, r2))
), ranks AS (
    SELECT *, avg(place) OVER (PARTITION BY series_id, metric, badness) AS shared FROM places
)
SELECT metrics.*,
    max(shared) FILTER (metric = 'rmse') AS rmse_rank,
    max(shared) FILTER (metric = 'mae') AS mae_rank,
    max(shared) FILTER (metric = 'mape') AS mape_rank,
    max(shared) FILTER (metric = 'directional_accuracy') AS directional_accuracy_rank,
    max(shared) FILTER (metric = 'r2') AS r2_rank,
    bool_or(metric = 'rmse' AND place = 1) AS is_best
FROM metrics JOIN ranks USING (series_id, model)
GROUP BY ALL

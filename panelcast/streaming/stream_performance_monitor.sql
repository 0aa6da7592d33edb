-- The hourly errors of every model and whether they have worsened.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), updates AS (
    SELECT series_id, model, date_trunc('hour', ts) AS hour_start, count(*) AS n_rows, avg(e * e) AS mse
    FROM scored
    GROUP BY ALL
)
SELECT *,
    CASE WHEN row_number() OVER run >= 100 THEN avg(mse) OVER (run ROWS 99 PRECEDING) END AS recent_mse,
    CASE WHEN row_number() OVER run >= 200
        THEN avg(mse) OVER (run ROWS BETWEEN 199 PRECEDING AND 100 PRECEDING) END AS previous_mse,
    coalesce(recent_mse > 1.1 * previous_mse, false) AS needs_adaptation
FROM updates
WINDOW run AS (PARTITION BY series_id, model ORDER BY hour_start)

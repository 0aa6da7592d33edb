-- The errors of the 24 forecasts before each one.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
)
SELECT series_id, model, ts, row_number() OVER earlier - 1 AS row_index,
    avg(abs(e)) OVER earlier AS mae, sqrt(avg(e * e) OVER earlier) AS rmse,
    100 * avg(abs(e / nullif(y, 0))) OVER earlier AS mape
FROM scored
WINDOW earlier AS (PARTITION BY series_id, model ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY row_index >= 24

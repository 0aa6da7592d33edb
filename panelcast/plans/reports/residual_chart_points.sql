-- Evenly thinned forecasts and residuals of every model.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
)
SELECT series_id, model, row_number() OVER (whole ORDER BY ts) - 1 AS row_index,
    ts, y AS y_true, p AS y_pred, e AS residual
FROM scored
WINDOW whole AS (PARTITION BY series_id, model)
QUALIFY row_index % greatest(count(*) OVER whole // 1000, 1) = 0

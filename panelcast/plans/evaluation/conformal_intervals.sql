-- Later forecasts with an interval from the earlier absolute errors.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), marked AS (
    SELECT *, row_number() OVER (whole ORDER BY ts) <= count(*) OVER whole * 4 // 5 AS calibrates
    FROM scored
    WINDOW whole AS (PARTITION BY series_id, model)
), widths AS (
    SELECT series_id, model, quantile_cont(abs(e), 0.95) AS half_width FROM marked WHERE calibrates GROUP BY ALL
)
SELECT series_id, model, ts, y AS y_true, p AS y_pred, half_width, p - half_width AS y_lower, p + half_width AS y_upper
FROM marked JOIN widths USING (series_id, model)
WHERE NOT calibrates

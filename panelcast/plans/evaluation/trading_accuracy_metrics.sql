-- Accuracy of every model for simple trading, arbitrage and peak shaving.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), marked AS (
    SELECT *, abs(e) / nullif(y, 0) AS share,
        quantile_cont(y, 0.75) OVER (PARTITION BY series_id, model) AS high,
        coalesce(y >= lag(y) OVER run AND y >= lead(y) OVER run, false) AS y_crest,
        coalesce(p >= lag(p) OVER run AND p >= lead(p) OVER run, false) AS p_crest
    FROM scored
    WINDOW run AS (PARTITION BY series_id, model ORDER BY ts)
)
SELECT series_id, model,
    100 * avg(if(share <= 0.05, 1, 0)) AS trading_accuracy_5pct,
    100 * avg(if(share <= 0.1, 1, 0)) FILTER (y >= high) AS peak_prediction_accuracy,
    100 * avg(((y >= high) = (p >= high))::INTEGER) AS peak_identification_accuracy,
    100 * avg((y_crest = p_crest)::INTEGER) AS peak_detection_accuracy,
    100 * avg(abs(share)) FILTER (y >= high) AS peak_magnitude_mape,
    coalesce(1 - abs((max(y) - min(y)) - (max(p) - min(p))) / nullif(max(y) - min(y), 0), 0) AS spread_accuracy
FROM marked
GROUP BY series_id, model

-- Hits within a margin, cost of errors, peak errors and price alarms of every model.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), marked AS (
    SELECT *, abs(e) / nullif(y, 0) AS share,
        y >= quantile_cont(y, 0.75) OVER (PARTITION BY series_id, model) AS is_peak
    FROM scored
)
SELECT series_id, model,
    100 * count(*) FILTER (share <= 0.05) / count(*) AS accuracy_5pct,
    100 * count(*) FILTER (share <= 0.1) / count(*) AS accuracy_10pct,
    100 * count(*) FILTER (share <= 0.2) / count(*) AS accuracy_20pct,
    sum(abs(e)) AS total_cost_error, avg(abs(e)) AS avg_cost_error,
    avg(abs(e)) FILTER (is_peak) AS peak_mae, 100 * avg(abs(share)) FILTER (is_peak) AS peak_mape,
    100 * avg(((y >= 80) = (p >= 80))::INTEGER) AS high_price_accuracy,
    100 * avg(((y >= 100) = (p >= 100))::INTEGER) AS critical_price_accuracy,
    100 * avg(((y <= 20) = (p <= 20))::INTEGER) AS low_price_accuracy
FROM marked
GROUP BY series_id, model

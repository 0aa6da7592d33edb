-- Two intervals from the spread of the forecasts themselves.
WITH forecasts AS (
    SELECT DISTINCT series_id, model, ts, y_pred FROM forecast_log WHERE isfinite(y_pred)
), spread AS (
    SELECT *, stddev_pop(y_pred) OVER (PARTITION BY series_id, model) AS s FROM forecasts
)
SELECT series_id, model, ts, y_pred,
    y_pred - 1.96 * 0.1 * s AS spread_lower, y_pred + 1.96 * 0.1 * s AS spread_upper,
    y_pred - 1.959964 * sqrt(0.1) * s AS posterior_lower, y_pred + 1.959964 * sqrt(0.1) * s AS posterior_upper
FROM spread

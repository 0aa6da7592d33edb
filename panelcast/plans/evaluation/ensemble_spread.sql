-- The distribution of the forecasts for each series and time.
WITH forecasts AS (
    SELECT DISTINCT series_id, model, ts, y_pred FROM forecast_log WHERE isfinite(y_pred)
)
SELECT series_id, ts, count(*) AS n_models, avg(y_pred) AS mean_pred, stddev_pop(y_pred) AS std_pred,
    min(y_pred) AS min_pred, quantile_cont(y_pred, 0.25) AS q25_pred, median(y_pred) AS median_pred,
    quantile_cont(y_pred, 0.75) AS q75_pred, max(y_pred) AS max_pred,
    mean_pred - 1.96 * std_pred AS lower_bound, mean_pred + 1.96 * std_pred AS upper_bound
FROM forecasts
GROUP BY series_id, ts

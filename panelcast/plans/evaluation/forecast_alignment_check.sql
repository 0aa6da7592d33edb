-- How the forecast times of each model differ from the priced times of the logged period.
WITH periods AS (
    SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts FROM forecast_log GROUP BY series_id
), actuals AS (
    SELECT series_id, list(DISTINCT ts) AS priced
    FROM price_readings JOIN periods USING (series_id)
    WHERE isfinite(price) AND ts BETWEEN first_ts AND last_ts
    GROUP BY series_id
), forecasts AS (
    SELECT series_id, model, list(DISTINCT ts) FILTER (isfinite(y_pred)) AS forecast FROM forecast_log GROUP BY ALL
), counts AS (
    SELECT series_id, model, coalesce(len(priced), 0) AS n_actuals, coalesce(len(forecast), 0) AS n_forecasts,
        coalesce(len(list_intersect(priced, forecast)), 0) AS n_both
    FROM forecasts LEFT JOIN actuals USING (series_id)
)
SELECT series_id, model, n_actuals, n_forecasts,
    n_actuals - n_both AS n_without_forecast, n_forecasts - n_both AS n_without_actual,
    CASE WHEN n_actuals = 0 OR n_forecasts = 0 THEN 'empty'
        WHEN n_without_forecast + n_without_actual = 0 THEN 'aligned' ELSE 'mismatch' END AS status
FROM counts

-- The mean, median and weighted mean of the forecasts for each origin and horizon.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
), runs AS (
    SELECT DISTINCT ON (series_id, model, origin_ts) * FROM horizon_forecasts ORDER BY run_id DESC
), steps AS (
    SELECT series_id, model, origin_ts,
        generate_subscripts(predictions, 1)::INTEGER AS horizon, unnest(predictions) AS p
    FROM runs
), forecasts AS (
    SELECT steps.*, price AS y, price - p AS e
    FROM steps LEFT JOIN prices ON prices.series_id = steps.series_id AND ts = origin_ts + to_hours(horizon)
    WHERE isfinite(p)
), weights AS (
    SELECT series_id, model, if(count(e) >= 2, 1 / (var_pop(e) + 1e-8), NULL) AS weight FROM forecasts GROUP BY ALL
)
SELECT series_id, origin_ts, horizon, count(*) AS n_models, avg(p) AS mean_pred, median(p) AS median_pred,
    sum(weight * p) / sum(weight) AS weighted_pred
FROM forecasts JOIN weights USING (series_id, model)
GROUP BY series_id, origin_ts, horizon

-- The errors of every model at each horizon.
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
)
SELECT series_id, model, horizon, count(*) AS n_rows, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
    100 * avg(abs(e / nullif(y, 0))) AS mape,
    CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN if(bool_and(e = 0), 1, 0)
        ELSE 1 - avg(e * e) / var_pop(y) END AS r2
FROM forecasts
WHERE y IS NOT NULL
GROUP BY series_id, model, horizon

-- The test errors and ranks of the six baselines.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE price BETWEEN -100 AND 1000
    GROUP BY series_id, ts
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY series_id ORDER BY ts) AS i,
        count(*) OVER (PARTITION BY series_id) AS n
    FROM prices
), training AS (
    SELECT series_id, count(*) AS m, avg(price) AS mean, arg_min(price, ts) AS first_price,
        list(price ORDER BY ts) FILTER (i > n * 4 // 5 - 168) AS p
    FROM numbered
    WHERE i <= n * 4 // 5
    GROUP BY series_id
), wide AS (
    SELECT series_id, ts, price AS y_true,
        p[-1] AS naive,
        if(m >= 24, p[-24], p[-1]) AS naive_24h,
        if(m >= 24, p[(i - m - 1) % 24 - 24], p[-1]) AS seasonal_naive,
        if(m >= 168, p[(i - m - 1) % 168 - 168], p[-1]) AS seasonal_naive_weekly,
        mean,
        p[-1] + (i - m) * (p[-1] - first_price) / greatest(m - 1, 1) AS drift
    FROM numbered JOIN training USING (series_id)
    WHERE i > m
), forecasts AS (
    FROM wide UNPIVOT (y_pred FOR model IN (naive, naive_24h, seasonal_naive, seasonal_naive_weekly, mean, drift))
), moves AS (
    SELECT *, y_true - y_pred AS e,
        sign(y_true - lag(y_true) OVER run) * sign(y_pred - lag(y_pred) OVER run) = 1 AS is_hit
    FROM forecasts
    WINDOW run AS (PARTITION BY series_id, model ORDER BY ts)
)
SELECT series_id, model, count(*) AS n_test, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    100 * avg(abs(e / nullif(y_true, 0))) AS mape,
    coalesce(100 * avg(is_hit::INTEGER), 0) AS directional_accuracy,
    rank() OVER (PARTITION BY series_id ORDER BY round(rmse, 6))::INTEGER AS rmse_rank
FROM moves
GROUP BY series_id, model

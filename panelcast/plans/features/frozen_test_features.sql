-- Test rows with the calendar and the features at the end of training.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY series_id ORDER BY ts) AS i,
        count(*) OVER (PARTITION BY series_id) AS n
    FROM prices
), training AS (
    SELECT series_id, count(*) AS m, list(price ORDER BY ts) AS p FROM numbered WHERE i <= n * 4 // 5 GROUP BY series_id
), frozen AS (
    SELECT series_id, m, p[-1] AS price_lag_1, coalesce(p[-24], p[-1]) AS price_lag_24,
        coalesce(p[-168], p[-1]) AS price_lag_168,
        list_avg(p[greatest(m - 23, 1):]) AS price_mean_24h,
        list_stddev_samp(p[greatest(m - 23, 1):]) AS price_std_24h,
        if(m >= 168, list_avg(p[m - 167:]), price_mean_24h) AS price_mean_168h,
        if(price_mean_24h = 0, 0, price_std_24h / price_mean_24h) AS price_volatility,
        price_lag_1 - price_lag_24 AS price_momentum_24h,
        (p[-1] - p[1]) / (m - 1) AS price_change
    FROM training
    WHERE m >= 2
)
SELECT series_id, ts, price, hour(ts)::INTEGER AS hour, isodow(ts)::INTEGER - 1 AS day_of_week,
    (strftime(ts, '%m-%d') IN ('01-01', '12-25'))::INTEGER AS is_holiday,
    frozen.* EXCLUDE (series_id, m)
FROM numbered JOIN frozen USING (series_id)
WHERE i > m

-- Feature rows for the 24 hours after each series.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
), changes AS (
    SELECT *, price - lag(price) OVER (PARTITION BY series_id ORDER BY ts) AS change FROM prices
), series AS (
    SELECT series_id, count(*) AS n, max(ts) AS last_ts, list(price ORDER BY ts) AS p, median(change) AS price_change
    FROM changes
    GROUP BY series_id
)
SELECT series_id, k::INTEGER AS step, last_ts + to_hours(k) AS ts,
    hour(ts)::INTEGER AS hour, isodow(ts)::INTEGER - 1 AS day_of_week, (day_of_week >= 5)::INTEGER AS is_weekend,
    (strftime(ts, '%m-%d') IN ('01-01', '12-25'))::INTEGER AS is_holiday,
    sin(2 * pi() * hour / 24) AS fourier_daily_sin_1,
    p[-1] AS price_lag_1, coalesce(p[-24], p[-1]) AS price_lag_24, coalesce(p[-168], p[1]) AS price_lag_168,
    list_avg(p[greatest(n - 23, 1):]) AS price_mean_24h,
    list_stddev_samp(p[greatest(n - 23, 1):]) AS price_std_24h,
    list_avg(p[greatest(n - 167, 1):]) AS price_mean_168h,
    if(price_mean_24h = 0, 0, price_std_24h / price_mean_24h) AS price_volatility,
    price_lag_1 - price_lag_24 AS price_momentum_24h,
    price_change
FROM series, range(1, 25) AS steps (k)

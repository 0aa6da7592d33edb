-- The mean price of every series by hour of the day.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
)
SELECT series_id, hour(ts)::INTEGER AS hour, count(*) AS n_prices, avg(price) AS mean_price FROM prices GROUP BY ALL

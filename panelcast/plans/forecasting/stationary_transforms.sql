-- Plain, logarithmic and seasonal differences.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
), wide AS (
    SELECT series_id, ts,
        price - lag(price) OVER series AS diff,
        ln(if(price > 0, price, NULL)) - lag(ln(if(price > 0, price, NULL))) OVER series AS log_diff,
        price - lag(price, 24) OVER series AS seasonal_diff
    FROM prices
    WINDOW series AS (PARTITION BY series_id ORDER BY ts)
)
SELECT series_id, ts, method, value FROM wide UNPIVOT (value FOR method IN (diff, log_diff, seasonal_diff))

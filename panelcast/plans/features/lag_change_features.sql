-- Lagged prices, their calendar interactions and price changes.
WITH prices AS (
    SELECT DISTINCT ON (series_id, ts) series_id, ts, if(isfinite(price), price, NULL) AS price
    FROM price_readings
    ORDER BY reading_id
), carried AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts) AS known FROM prices
)
SELECT series_id, ts, price,
    lag(price, 1) OVER series AS price_lag_1,
    lag(price, 2) OVER series AS price_lag_2,
    lag(price, 3) OVER series AS price_lag_3,
    lag(price, 6) OVER series AS price_lag_6,
    lag(price, 12) OVER series AS price_lag_12,
    lag(price, 24) OVER series AS price_lag_24,
    lag(price, 48) OVER series AS price_lag_48,
    lag(price, 168) OVER series AS price_lag_168,
    price_lag_1 * hour(ts) AS price_hour_interaction_lag_1,
    price_lag_1 * (isodow(ts) - 1) AS price_day_interaction_lag_1,
    price_lag_24 * hour(ts) AS price_hour_interaction_lag_24,
    price_lag_24 * (isodow(ts) - 1) AS price_day_interaction_lag_24,
    price - price_lag_1 AS price_change,
    known / nullif(lag(known) OVER series, 0) - 1 AS price_change_pct,
    price - price_lag_24 AS price_momentum_24h
FROM carried
WINDOW series AS (PARTITION BY series_id ORDER BY ts)

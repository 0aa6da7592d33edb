-- Accuracy and trading returns of repeating the last 24 prices, fold after fold.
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
), scored AS (
    SELECT series_id, ts, price AS y, lag(price, 24) OVER (PARTITION BY series_id ORDER BY ts) AS p
    FROM numbered
    QUALIFY i > 1000 AND i <= n - (n - 1000) % 24
), signals AS (
    SELECT *,
        CASE WHEN row_number() OVER (whole ORDER BY ts) = 1 THEN 0
            WHEN p < 0.9 * median(y) OVER whole THEN 1
            WHEN p > 1.1 * median(y) OVER whole THEN -1 END AS signal
    FROM scored
    WINDOW whole AS (PARTITION BY series_id)
), gains AS (
    SELECT *, y - lag(y) OVER run AS change, sign(change) * sign(p - lag(p) OVER run) = 1 AS is_hit,
        coalesce(lag(signal IGNORE NULLS) OVER run * change / nullif(lag(y) OVER run, 0), 0) AS gain
    FROM signals
    WINDOW run AS (PARTITION BY series_id ORDER BY ts)
)
SELECT series_id, count(*) AS n_predictions, sqrt(avg((y - p) ** 2)) AS rmse, avg(abs(y - p)) AS mae,
    rmse / nullif(sqrt(avg(change ** 2)), 0) AS theil_u, 100 * avg(is_hit::INTEGER) AS directional_accuracy,
    sum(gain) AS total_return, 100 * avg((gain > 0)::INTEGER) AS win_rate
FROM gains
GROUP BY series_id

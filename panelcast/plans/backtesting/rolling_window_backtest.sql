-- Errors of three baselines on blocks of 24 rows, each forecast from the 1000 before.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE price BETWEEN -100 AND 1000
    GROUP BY series_id, ts
), numbered AS (
    SELECT *, row_number() OVER series - 1 AS i, i - (i - 1000) % 24 AS window_start,
        lag(price) OVER series AS previous, lag(price, 24) OVER series AS day_ago,
        lag(price, 1000) OVER series AS oldest,
        avg(price) OVER (series ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING) AS level
    FROM prices
    WINDOW series AS (PARTITION BY series_id ORDER BY ts)
    QUALIFY i >= 1000
), wide AS (
    SELECT tested.series_id, tested.window_start, tested.ts, tested.price AS y,
        opening.level AS mean,
        tested.day_ago AS seasonal_naive,
        opening.previous + (tested.i - opening.i + 1) * (opening.previous - opening.oldest) / 999 AS drift
    FROM numbered AS tested
    JOIN numbered AS opening ON opening.series_id = tested.series_id AND opening.i = tested.window_start
)
SELECT series_id, model, window_start, min(ts) AS test_start, count(*) AS n_test,
    avg((y - p) ** 2) AS mse, avg(abs(y - p)) AS mae, sqrt(mse) AS rmse
FROM wide UNPIVOT (p FOR model IN (mean, seasonal_naive, drift))
GROUP BY series_id, model, window_start

-- Five expanding folds per series.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
), series AS (
    SELECT series_id, count(*) AS n, list(ts ORDER BY ts) AS times FROM prices GROUP BY series_id HAVING n >= 6
)
SELECT series_id, k::INTEGER AS fold, n - (6 - k) * (n // 6) AS n_train, n // 6 AS n_test,
    times[1] AS train_start, times[n_train] AS train_end,
    times[n_train + 1] AS test_start, times[n_train + n_test] AS test_end
FROM series, range(1, 6) AS folds (k)

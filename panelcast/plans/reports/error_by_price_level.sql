-- The mean absolute error of every model within each price level.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), levels (level_lower, level_upper) AS (
    VALUES (0, 25), (25, 50), (50, 75), (75, 100), (100, 150), (150, 200), (200, NULL)
)
SELECT series_id, model, level_lower, level_upper, count(*) AS n_rows, avg(abs(e)) AS mae
FROM scored JOIN levels ON y >= level_lower AND (y < level_upper OR level_upper IS NULL)
GROUP BY ALL

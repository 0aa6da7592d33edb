-- The errors of every model in 30 bins.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), ranges AS (
    SELECT series_id, model, count(*) AS n, if(min(e) = max(e), 0.5, 0) AS margin,
        min(e) - margin AS low, max(e) + margin AS high, (high - low) / 30 AS width
    FROM scored
    GROUP BY series_id, model
), binned AS (
    SELECT ranges.*, least(floor(30 * ((e - low) / (high - low))), 29)::INTEGER AS bin
    FROM scored JOIN ranges USING (series_id, model)
)
SELECT series_id, model, bin, low + bin * width AS bin_lower, count(*) AS n_rows, n_rows / width / n AS density
FROM binned
GROUP BY series_id, model, bin, low, width, n

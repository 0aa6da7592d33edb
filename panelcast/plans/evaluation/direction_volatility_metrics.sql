-- How well each model follows direction and volatility.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), moves AS (
    SELECT *, sign(y - lag(y) OVER run) * sign(p - lag(p) OVER run) = 1 AS is_hit,
        if(row_number() OVER run >= 24, list_stddev_samp(list(y) OVER (run ROWS 23 PRECEDING)), NULL) AS y_spread,
        if(row_number() OVER run >= 24, list_stddev_samp(list(p) OVER (run ROWS 23 PRECEDING)), NULL) AS p_spread
    FROM scored
    WINDOW run AS (PARTITION BY series_id, model ORDER BY ts)
)
SELECT series_id, model, count(*) AS n_rows,
    coalesce(100 * avg(is_hit::INTEGER), 0) AS directional_accuracy,
    sqrt(avg(e * e) FILTER (is_hit)) AS directional_rmse,
    CASE WHEN n_rows < 24 THEN 0
        WHEN least(max(y_spread) - min(y_spread), max(p_spread) - min(p_spread)) >= 1e-6 THEN corr(y_spread, p_spread)
    END AS volatility_correlation
FROM moves
GROUP BY series_id, model

-- The returns of buying on low forecasts and selling on high ones.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), signals AS (
    SELECT *,
        CASE WHEN row_number() OVER (whole ORDER BY ts) = 1 THEN 0
            WHEN p < 0.9 * median(y) OVER whole THEN 1
            WHEN p > 1.1 * median(y) OVER whole THEN -1 END AS signal
    FROM scored
    WINDOW whole AS (PARTITION BY series_id, model)
), gains AS (
    SELECT *, y - lag(y) OVER run AS change,
        coalesce(lag(signal IGNORE NULLS) OVER run * change / nullif(lag(y) OVER run, 0), 0) AS gain
    FROM signals
    WINDOW run AS (PARTITION BY series_id, model ORDER BY ts)
), totals AS (
    SELECT *, sum(gain) OVER (PARTITION BY series_id, model ORDER BY ts) AS total FROM gains
), drawdowns AS (
    SELECT *, total - max(total) OVER (PARTITION BY series_id, model ORDER BY ts) AS drawdown FROM totals
)
SELECT series_id, model, sum(gain) AS total_return, sqrt(252) * avg(gain) / (stddev_pop(gain) + 1e-8) AS sharpe_ratio,
    min(drawdown) AS max_drawdown, 100 * avg((gain > 0)::INTEGER) AS win_rate
FROM drawdowns
GROUP BY series_id, model

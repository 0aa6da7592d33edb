-- The errors of every model in each hour of the day.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p, y_true - y_pred AS e
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
)
SELECT series_id, model, h::INTEGER AS hour, count(*) FILTER (hour(ts) = h) AS n_rows,
    coalesce(avg(abs(e)) FILTER (hour(ts) = h), 0) AS mae,
    coalesce(sqrt(avg(e * e) FILTER (hour(ts) = h)), 0) AS rmse
FROM scored, range(24) AS hours (h)
GROUP BY series_id, model, h

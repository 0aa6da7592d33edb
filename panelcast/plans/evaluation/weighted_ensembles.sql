-- Later forecasts combined by plain vote and by inverse past error.
WITH forecasts AS (
    SELECT DISTINCT series_id, model, ts, y_true, y_pred FROM forecast_log WHERE isfinite(y_pred)
), marked AS (
    SELECT *, dense_rank() OVER (series ORDER BY ts) <= count(DISTINCT ts) OVER series * 4 // 5 AS is_past
    FROM forecasts
    WINDOW series AS (PARTITION BY series_id)
), weights AS (
    SELECT series_id, model, avg((y_true - y_pred) ** 2) AS mse, 1 / (mse + 1e-8) AS weight,
        row_number() OVER (PARTITION BY series_id ORDER BY round(mse, 6), model) <= 3 AS is_among_best
    FROM marked
    WHERE is_past AND isfinite(y_true)
    GROUP BY series_id, model
)
SELECT series_id, ts, count(*) AS n_models, avg(y_pred) AS voting, sum(weight * y_pred) / sum(weight) AS weighted,
    sum(weight * y_pred) FILTER (is_among_best) / sum(weight) FILTER (is_among_best) AS best_three
FROM marked LEFT JOIN weights USING (series_id, model)
WHERE NOT is_past
GROUP BY series_id, ts

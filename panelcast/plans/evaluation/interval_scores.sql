-- Coverage, width and score of the models' own intervals.
SELECT series_id, model, count(*) AS n_rows,
    avg((y_true BETWEEN y_lower AND y_upper)::INTEGER) AS coverage_probability,
    avg(y_upper - y_lower) AS average_interval_width,
    avg(abs(y_pred - (y_lower + y_upper) / 2)) AS mad_from_center,
    avg(y_upper - y_lower + 40 * (greatest(0, y_lower - y_true) + greatest(0, y_true - y_upper)))
        AS prediction_interval_score,
    0.95::DOUBLE AS target_coverage
FROM (SELECT DISTINCT * FROM forecast_log)
WHERE isfinite(y_true) AND isfinite(y_pred) AND isfinite(y_lower) AND isfinite(y_upper)
GROUP BY series_id, model

-- The local peaks of price and forecast, and how many they share.
WITH scored AS (
    SELECT DISTINCT series_id, model, ts, y_true AS y, y_pred AS p
    FROM forecast_log
    WHERE isfinite(y_true) AND isfinite(y_pred)
), peaks AS (
    SELECT *,
        count(*) OVER around = 6 AND y > max(y) OVER around AS y_peak,
        count(*) OVER around = 6 AND p > max(p) OVER around AS p_peak
    FROM scored
    WINDOW around AS (
        PARTITION BY series_id, model ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT series_id, model, count(*) FILTER (y_peak) AS n_actual_peaks, count(*) FILTER (p_peak) AS n_predicted_peaks,
    count(*) FILTER (y_peak AND p_peak) AS n_shared_peaks,
    n_shared_peaks / greatest(n_actual_peaks, 1) AS peak_detection_accuracy,
    coalesce(1 - abs((max(y) - min(y)) - (max(p) - min(p))) / nullif(max(y) - min(y), 0), 0) AS spread_accuracy
FROM peaks
GROUP BY series_id, model

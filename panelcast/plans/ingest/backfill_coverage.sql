-- The expected, present and missing hours of every request window.
WITH spans AS (
    SELECT *, coalesce(end_date, DATE '2024-04-10') AS last_day FROM market_series
), windows AS (
    SELECT spans.*, k::INTEGER AS window_no,
        start_date + 31 * window_no AS window_start,
        least(window_start + 30, last_day) AS window_end
    FROM spans, unnest(range((last_day - start_date) // 31 + 1)) AS numbers (k)
    WHERE start_date <= last_day
), hours AS (
    SELECT DISTINCT series_id, date_trunc('hour', ts) AS hour FROM price_readings WHERE isfinite(price)
)
SELECT windows.series_id, window_no, window_start, window_end,
    24 * (window_end - window_start + 1) AS expected_hours,
    count(hour) AS present_hours,
    expected_hours - present_hours AS missing_hours
FROM windows
LEFT JOIN hours ON hours.series_id = windows.series_id AND hour::DATE BETWEEN window_start AND window_end
GROUP BY windows.series_id, window_no, window_start, window_end

-- The request windows of every valid series, with its service codes.
WITH spans AS (
    SELECT *, coalesce(end_date, DATE '2024-04-10') AS last_day FROM market_series
), windows AS (
    SELECT spans.*, k::INTEGER AS window_no,
        start_date + 31 * window_no AS window_start,
        least(window_start + 30, last_day) AS window_end
    FROM spans, unnest(range((last_day - start_date) // 31 + 1)) AS numbers (k)
    WHERE start_date <= last_day
)
SELECT series_id, window_no, window_start, window_end, country_name,
    coalesce(domain_code, '10Y' || country_code || repeat('-', 10)) AS domain_code,
    if(market_type = 'day_ahead', 'A44', 'A65') AS document_type
FROM windows JOIN countries USING (country_code)

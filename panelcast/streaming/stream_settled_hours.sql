-- The hourly prices that ended at least 72 hours before their series' newest reading, if all arrive in one run.
WITH readings AS (
    SELECT *, max(ts) OVER (PARTITION BY series_id) AS newest
    FROM (SELECT DISTINCT * FROM price_readings WHERE isfinite(price))
)
SELECT series_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
    avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM readings
WHERE date_trunc('hour', ts) + INTERVAL 1 HOUR <= newest - INTERVAL 72 HOUR
GROUP BY ALL

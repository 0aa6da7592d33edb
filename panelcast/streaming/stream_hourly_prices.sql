-- Hourly prices from the readings that arrived in time.
SELECT series_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
    avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT * FROM price_readings)
WHERE isfinite(price) AND received_at <= ts + INTERVAL 72 HOUR
GROUP BY ALL

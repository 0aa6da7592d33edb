-- The first reading of every series and time.
SELECT DISTINCT ON (series_id, ts) series_id, ts, reading_id, if(isfinite(price), price, NULL) AS price, received_at
FROM price_readings
ORDER BY reading_id

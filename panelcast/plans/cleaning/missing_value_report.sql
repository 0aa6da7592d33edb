-- Missing values per series or station and column.
WITH prices AS (
    SELECT DISTINCT ON (series_id, ts) series_id, ts, if(isfinite(price), price, NULL) AS price
    FROM price_readings
    ORDER BY reading_id
), weather AS (
    SELECT DISTINCT ON (station_id, ts) station_id, ts,
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(humidity), humidity, NULL) AS humidity,
        if(isfinite(pressure), pressure, NULL) AS pressure,
        if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
        if(isfinite(cloud_cover), cloud_cover, NULL) AS cloud_cover
    FROM weather_readings
    ORDER BY observation_id
), cells AS (
    SELECT 'price' AS source, series_id AS source_id, 'price' AS column_name, price AS x FROM prices
    UNION ALL
    SELECT 'weather', station_id, name, x
    FROM weather UNPIVOT INCLUDE NULLS (x FOR name IN (temperature, humidity, pressure, wind_speed, cloud_cover))
)
SELECT source, source_id, column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
    n_missing / n_rows AS missing_fraction, 10 * n_missing > n_rows AS over_threshold
FROM cells
GROUP BY source, source_id, column_name

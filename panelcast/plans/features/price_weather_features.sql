-- Prices with the weather of their station and the features derived from it.
WITH prices AS (
    SELECT DISTINCT ON (series_id, ts) series_id, ts, if(isfinite(price), price, NULL) AS price
    FROM price_readings
    ORDER BY reading_id
), weather AS (
    SELECT DISTINCT ON (station_id, ts) station_id, ts,
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
        if(isfinite(cloud_cover), cloud_cover, NULL) AS cloud_cover
    FROM weather_readings
    ORDER BY observation_id
)
SELECT series_id, ts, price, temperature, wind_speed, cloud_cover,
    temperature * temperature AS temp_squared,
    if(temperature < 20, 0, temperature - 20) AS temp_cooling,
    if(temperature > 15, 0, 15 - temperature) AS temp_heating,
    wind_speed ** 3 AS wind_power,
    CASE WHEN cloud_cover IS NOT NULL
        THEN greatest(0, sin(pi() * hour(ts) / 12) * (1 - cloud_cover / 100)) END AS solar_potential,
    lag(temperature, 1) OVER series AS temp_lag_1,
    lag(temperature, 24) OVER series AS temp_lag_24,
    lag(temperature, 168) OVER series AS temp_lag_168
FROM prices LEFT JOIN market_series USING (series_id) LEFT JOIN weather USING (station_id, ts)
WINDOW series AS (PARTITION BY series_id ORDER BY ts)

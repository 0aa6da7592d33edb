-- Heating, cooling, wind, solar, sky and lag features of every station.
WITH weather AS (
    SELECT DISTINCT ON (station_id, ts) station_id, ts,
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
        if(isfinite(cloud_cover), cloud_cover, NULL) AS cloud_cover
    FROM weather_readings
    ORDER BY observation_id
)
SELECT station_id, ts,
    temperature * temperature AS temp_squared,
    if(temperature < 20, 0, temperature - 20) AS temp_cooling,
    if(temperature > 15, 0, 15 - temperature) AS temp_heating,
    wind_speed ** 3 AS wind_power,
    CASE WHEN cloud_cover IS NOT NULL
        THEN greatest(0, sin(pi() * hour(ts) / 12) * (1 - cloud_cover / 100)) END AS solar_potential,
    if(cloud_cover < 25, 1, 0) AS is_clear,
    if(cloud_cover > 75, 1, 0) AS is_overcast,
    lag(temperature, 1) OVER station AS temp_lag_1,
    lag(temperature, 24) OVER station AS temp_lag_24,
    lag(temperature, 168) OVER station AS temp_lag_168,
    lag(wind_speed, 1) OVER station AS wind_lag_1,
    lag(wind_speed, 24) OVER station AS wind_lag_24,
    lag(wind_speed, 168) OVER station AS wind_lag_168
FROM weather
WINDOW station AS (PARTITION BY station_id ORDER BY ts)

-- Weather with the main measurements filled, on an hourly grid.
WITH weather AS (
    SELECT DISTINCT ON (station_id, ts) station_id, ts,
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(humidity), humidity, NULL) AS humidity,
        if(isfinite(pressure), pressure, NULL) AS pressure,
        if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
        if(isfinite(wind_direction), wind_direction, NULL) AS wind_direction,
        if(isfinite(cloud_cover), cloud_cover, NULL) AS cloud_cover,
        if(isfinite(visibility), visibility, NULL) AS visibility,
        weather_description
    FROM weather_readings
    ORDER BY observation_id
), cells AS (
    SELECT station_id, ts, name, x, row_number() OVER (PARTITION BY station_id, name ORDER BY ts) AS i
    FROM weather UNPIVOT INCLUDE NULLS (x FOR name IN (temperature, humidity, pressure, wind_speed, cloud_cover))
), neighbours AS (
    SELECT *,
        last_value(x IGNORE NULLS) OVER upto AS earlier,
        max(i) FILTER (x IS NOT NULL) OVER upto AS earlier_i,
        last_value(x IGNORE NULLS) OVER onward AS later,
        min(i) FILTER (x IS NOT NULL) OVER onward AS later_i,
        coalesce(x, earlier + (later - earlier) * (i - earlier_i) / (later_i - earlier_i), earlier) AS linear
    FROM cells
    WINDOW upto AS (PARTITION BY station_id, name ORDER BY i), onward AS (PARTITION BY station_id, name ORDER BY i DESC)
), filled AS (
    PIVOT neighbours ON name IN ('temperature', 'humidity', 'pressure', 'wind_speed', 'cloud_cover')
    USING max(linear)
    GROUP BY station_id, ts
), grid AS (
    SELECT station_id, unnest(range(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM weather
    GROUP BY station_id
)
SELECT station_id, ts, filled.temperature, filled.humidity, filled.pressure, filled.wind_speed, wind_direction,
    filled.cloud_cover, visibility, weather_description
FROM grid LEFT JOIN filled USING (station_id, ts) LEFT JOIN weather USING (station_id, ts)

-- The next 24 hours from the latest prices at the same hour and weekday.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE price BETWEEN -100 AND 1000
    GROUP BY series_id, ts
), series AS (
    SELECT series_id, max(ts) AS last_ts, list(price ORDER BY ts DESC)[:48] AS latest,
        list_avg(latest[:24]) AS recent, recent - list_avg(list_reverse(latest)[:24]) AS trend
    FROM prices
    GROUP BY series_id
), by_slot AS (
    SELECT series_id, hour(ts) AS hour, isodow(ts) AS weekday, list_avg(list(price ORDER BY ts DESC)[:10]) AS slot_mean
    FROM prices
    GROUP BY ALL
), by_hour AS (
    SELECT series_id, hour(ts) AS hour, list_avg(list(price ORDER BY ts DESC)[:20]) AS hour_mean
    FROM prices
    GROUP BY ALL
), ahead AS (
    SELECT series.*, k::INTEGER AS step, last_ts + to_hours(k) AS ts, hour(ts) AS hour, isodow(ts) AS weekday
    FROM series, range(1, 25) AS steps (k)
)
SELECT series_id, step, ts, coalesce(slot_mean + 0.1 * trend, hour_mean, recent) AS predicted_price,
    CASE WHEN slot_mean IS NOT NULL THEN 'hour_weekday' WHEN hour_mean IS NOT NULL THEN 'hour' ELSE 'recent' END
        AS basis
FROM ahead LEFT JOIN by_slot USING (series_id, hour, weekday) LEFT JOIN by_hour USING (series_id, hour)

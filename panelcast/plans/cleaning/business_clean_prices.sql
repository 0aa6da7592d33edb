-- Prices without negative or extreme ones, and with zero and tiny ones replaced.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
), remaining AS (
    SELECT series_id, ts, price AS raw_price, min(price) OVER (PARTITION BY series_id) < 0.1 AS troubled
    FROM prices
    QUALIFY price >= 0
), replaced AS (
    SELECT *,
        coalesce(
            last_value(nullif(raw_price, 0) IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts DESC),
            last_value(nullif(raw_price, 0) IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts)
        ) AS non_zero,
        CASE WHEN NOT troubled THEN raw_price WHEN non_zero < 1 THEN 1 ELSE non_zero END AS price
    FROM remaining
)
SELECT series_id, ts, raw_price, price FROM replaced WHERE price IS NULL OR price <= 500

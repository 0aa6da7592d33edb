-- Rows since the last peak and valley, and the place of each price in its day and week.
WITH prices AS (
    SELECT DISTINCT ON (series_id, ts) series_id, ts, if(isfinite(price), price, NULL) AS price
    FROM price_readings
    ORDER BY reading_id
), marked AS (
    SELECT *, row_number() OVER series - 1 AS i,
        price = max(price) OVER (series ROWS 23 PRECEDING) AS is_peak,
        price = min(price) OVER (series ROWS 23 PRECEDING) AS is_valley
    FROM prices
    WINDOW series AS (PARTITION BY series_id ORDER BY ts)
)
SELECT series_id, ts,
    i - max(if(is_peak, i, 0)) OVER series AS time_since_peak,
    i - max(if(is_valley, i, 0)) OVER series AS time_since_valley,
    (price - min(price) OVER daily) / (max(price) OVER daily - min(price) OVER daily + 1e-8) AS price_position_daily,
    (price - min(price) OVER weekly) / (max(price) OVER weekly - min(price) OVER weekly + 1e-8) AS price_position_weekly
FROM marked
WINDOW series AS (PARTITION BY series_id ORDER BY ts),
    daily AS (PARTITION BY series_id, ts::DATE),
    weekly AS (PARTITION BY series_id, weekofyear(ts))

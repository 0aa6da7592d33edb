-- Prices far from their mean or outside the plausible range.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
)
SELECT series_id, ts, price,
    CASE WHEN min(price) OVER series < max(price) OVER series
        THEN abs(price - avg(price) OVER series) / stddev_samp(price) OVER series END AS z_score,
    coalesce(z_score > if(count(*) OVER series < 100, 5, 3), false) AS is_outlier,
    price NOT BETWEEN -100 AND 1000 AS out_of_range
FROM prices
WINDOW series AS (PARTITION BY series_id)
QUALIFY is_outlier OR out_of_range

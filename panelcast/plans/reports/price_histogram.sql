-- The prices of every series in 50 bins.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
), binned AS (
    SELECT series_id, min(price) OVER series AS low, max(price) OVER series AS high,
        if(low = high, 0, least(floor(50 * ((price - low) / (high - low))), 49))::INTEGER AS bin
    FROM prices
    WINDOW series AS (PARTITION BY series_id)
)
SELECT series_id, bin, low + bin * (high - low) / 50 AS bin_lower, low + (bin + 1) * (high - low) / 50 AS bin_upper,
    count(*) AS n_prices
FROM binned
GROUP BY series_id, bin, low, high

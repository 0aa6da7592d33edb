-- The span, distribution and troublesome prices of every series.
WITH prices AS (
    SELECT DISTINCT ON (series_id, ts) series_id, ts, if(isfinite(price), price, NULL) AS price
    FROM price_readings
    ORDER BY reading_id
)
SELECT series_id, count(*) AS n_rows, count(*) - count(price) AS n_missing, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(price) AS mean_price, stddev_samp(price) AS std_price, min(price) AS min_price,
    quantile_cont(price, 0.25) AS q25_price, median(price) AS median_price, quantile_cont(price, 0.75) AS q75_price,
    max(price) AS max_price,
    count(*) FILTER (price < 0) AS n_negative,
    count(*) FILTER (price = 0) AS n_zero,
    count(*) FILTER (price < 0.1) AS n_very_low,
    count(*) FILTER (price < 1) AS n_low,
    count(*) FILTER (price > 500) AS n_extreme
FROM prices
GROUP BY series_id

-- Exact trailing medians and quantiles.
WITH prices AS (
    SELECT DISTINCT ON (series_id, ts) series_id, ts, if(isfinite(price), price, NULL) AS price
    FROM price_readings
    ORDER BY reading_id
)
SELECT series_id, ts,
    quantile_cont(price, 0.5) OVER (series ROWS 2 PRECEDING) AS price_median_3h,
    quantile_cont(price, 0.5) OVER (series ROWS 5 PRECEDING) AS price_median_6h,
    quantile_cont(price, 0.5) OVER (series ROWS 11 PRECEDING) AS price_median_12h,
    quantile_cont(price, 0.5) OVER (series ROWS 23 PRECEDING) AS price_median_24h,
    quantile_cont(price, 0.5) OVER (series ROWS 47 PRECEDING) AS price_median_48h,
    quantile_cont(price, 0.5) OVER (series ROWS 167 PRECEDING) AS price_median_168h,
    quantile_cont(price, 0.1) OVER (series ROWS 23 PRECEDING) AS price_q10_24h,
    quantile_cont(price, 0.25) OVER (series ROWS 23 PRECEDING) AS price_q25_24h,
    quantile_cont(price, 0.75) OVER (series ROWS 23 PRECEDING) AS price_q75_24h,
    quantile_cont(price, 0.9) OVER (series ROWS 23 PRECEDING) AS price_q90_24h,
    quantile_cont(price, 0.1) OVER (series ROWS 167 PRECEDING) AS price_q10_168h,
    quantile_cont(price, 0.25) OVER (series ROWS 167 PRECEDING) AS price_q25_168h,
    quantile_cont(price, 0.75) OVER (series ROWS 167 PRECEDING) AS price_q75_168h,
    quantile_cont(price, 0.9) OVER (series ROWS 167 PRECEDING) AS price_q90_168h
FROM prices
WINDOW series AS (PARTITION BY series_id ORDER BY ts)
